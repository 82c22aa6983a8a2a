"""Queries for borrowers, outstanding principal and overdue ratios."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import exposure, network, risk
from loanlens.queries.defaults import AS_OF
from loanlens.queries.sql_fragments import (
    AGE,
    AGE_GROUP,
    OPEN_LOANS,
    TODAY,
    percentage_sql,
)
from loanlens.sources.portfolio import Portfolio


def active_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct customers with an open loan."""
    return exposure.active_borrowers(Portfolio.from_folder(spark, folder))


ACTIVE_BORROWERS_SQL = (
    f"SELECT count(DISTINCT customer_id) AS active_borrowers FROM {OPEN_LOANS}"
)


def avg_age_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average borrower age by loan type for open personal loans and mortgages."""
    return exposure.avg_age_by_loan_type(Portfolio.from_folder(spark, folder), AS_OF)


AVG_AGE_BY_LOAN_TYPE_SQL = f"""
SELECT loan_type, (sum({AGE}) // count(dob))::INT AS avg_age
FROM {OPEN_LOANS} JOIN bank_customers USING (customer_id)
WHERE loan_type IN ('personal', 'mortgage')
GROUP BY ALL
"""


def top_borrower_by_loan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer with the most open loans."""
    return exposure.top_borrower_by_loan_count(Portfolio.from_folder(spark, folder))


TOP_BORROWER_BY_LOAN_COUNT_SQL = f"""
SELECT customer_id, full_name, count(*) AS loan_count, sum(loan_amount) AS total_outstanding
FROM {OPEN_LOANS} JOIN bank_customers USING (customer_id)
GROUP BY ALL ORDER BY 3 DESC, 4 DESC, customer_id LIMIT 1
"""


def total_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total principal of open loans."""
    return exposure.total_outstanding(Portfolio.from_folder(spark, folder))


TOTAL_OUTSTANDING_SQL = (
    f"SELECT sum(loan_amount) AS total_outstanding_principal FROM {OPEN_LOANS}"
)


def outstanding_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total principal of open loans by loan type."""
    return exposure.outstanding_by_loan_type(Portfolio.from_folder(spark, folder))


OUTSTANDING_BY_LOAN_TYPE_SQL = f"""
SELECT loan_type, sum(loan_amount) AS total_outstanding_principal FROM {OPEN_LOANS} GROUP BY ALL
"""


def top_customers_by_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest exposures to a single customer."""
    return exposure.top_customers_by_outstanding(Portfolio.from_folder(spark, folder))


TOP_CUSTOMERS_BY_OUTSTANDING_SQL = f"""
SELECT customer_id, full_name, sum(loan_amount) AS total_outstanding_principal
FROM {OPEN_LOANS} JOIN bank_customers USING (customer_id)
GROUP BY ALL ORDER BY 3 DESC, customer_id LIMIT 10
"""


def exposure_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return borrower concentration (largest share and Herfindahl index) by loan type."""
    return exposure.exposure_concentration(Portfolio.from_folder(spark, folder))


EXPOSURE_CONCENTRATION_SQL = f"""
SELECT loan_type, count(*) AS n_borrowers, sum(held) AS principal, max(share) AS largest_share,
    sum(share * share) AS herfindahl
FROM (
    SELECT loan_type, sum(loan_amount) AS held,
        held::DOUBLE / sum(held) OVER (PARTITION BY loan_type) AS share
    FROM {OPEN_LOANS} WHERE loan_amount > 0 GROUP BY loan_type, customer_id
)
GROUP BY loan_type
"""


def overdue_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of active and overdue principal overdue 31+ days past maturity."""
    return risk.overdue_ratio(Portfolio.from_folder(spark, folder), AS_OF)


OVERDUE_RATIO_SQL = f"""
SELECT 100 * (sum(loan_amount) FILTER (status = 'overdue' AND {TODAY} - due_date > 30))::DOUBLE
    / nullif(sum(loan_amount) FILTER (status IN ('active', 'overdue')), 0) AS pct_overdue_30d
FROM bank_loan_accounts
"""

_OVERDUE_SHARES = f"""
    sum(if(status = 'overdue', loan_amount, 0)) AS overdue_amount,
    sum(loan_amount) AS total_amount,
    {percentage_sql("overdue_amount", "total_amount")} AS pct_overdue
"""


def overdue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of principal overdue by borrower age group."""
    return risk.overdue_by_age_group(Portfolio.from_folder(spark, folder), AS_OF)


OVERDUE_BY_AGE_GROUP_SQL = f"""
SELECT {AGE_GROUP} AS age_group, {_OVERDUE_SHARES}
FROM bank_loan_accounts JOIN bank_customers USING (customer_id) GROUP BY 1
"""


def overdue_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of principal overdue by loan type, highest first."""
    return risk.overdue_by_loan_type(Portfolio.from_folder(spark, folder))


OVERDUE_BY_LOAN_TYPE_SQL = f"""
SELECT loan_type, {_OVERDUE_SHARES} FROM bank_loan_accounts
GROUP BY 1 ORDER BY pct_overdue DESC NULLS LAST, loan_type NULLS FIRST
"""


def connected_borrower_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return open principal for connected components of customers linked by phone or email."""
    return network.connected_borrower_exposure(Portfolio.from_folder(spark, folder))


CONNECTED_BORROWER_EXPOSURE_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM bank_customers
    UNION ALL
    SELECT customer_id, 'email',
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM bank_customers
), links AS (
    SELECT x.customer_id AS here, y.customer_id AS there
    FROM contacts x JOIN contacts y USING (kind, contact) WHERE contact != ''
), reachable(customer_id, member) AS (
    SELECT customer_id, customer_id FROM bank_customers
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = member
), members AS (
    SELECT customer_id, min(member) AS group_id, (
        SELECT coalesce(sum(loan_amount), 0) FROM {OPEN_LOANS} l WHERE l.customer_id = r.customer_id
    ) AS own_principal
    FROM reachable r GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, own_principal,
    sum(own_principal) OVER (PARTITION BY group_id) AS group_principal
FROM members
"""
