"""Queries that validate and ingest pending customers and loans from the extract."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import intake
from loanlens.queries.defaults import AS_OF, create_scratch_warehouse
from loanlens.queries.sql_fragments import (
    LOAN_REQUESTS,
    NOW,
    PLAIN_NUMBER,
    strict_date_sql,
)
from loanlens.sources.parquet import read_table
from loanlens.sources.tables import CUSTOMER_INTAKE, LOAN_INTAKE


def onboard_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid new customers and return the outcome of each submission."""
    submissions = read_table(spark, folder, CUSTOMER_INTAKE)
    return create_scratch_warehouse(spark, folder).run(
        "onboard", intake.onboard_customers, submissions, AS_OF
    )


ONBOARD_CUSTOMERS_SQL = f"""
WITH checked AS (
    SELECT DISTINCT *, {strict_date_sql("dob")} AS born,
        CASE
            WHEN full_name IS NULL THEN 'missing_name'
            WHEN length(full_name) > 200 OR length(id_card) > 20 OR length(phone) > 20
                OR length(email) > 100 THEN 'too_long'
            WHEN dob IS NOT NULL AND born IS NULL THEN 'bad_dob'
        END AS fault
    FROM customer_intake
), decided AS (
    SELECT *, fault IS NULL
        AND NOT EXISTS (FROM bank_customers s WHERE s.id_card IS NOT DISTINCT FROM c.id_card)
        AND intake_id = min(intake_id) OVER (PARTITION BY fault, id_card) AS ok
    FROM checked c
)
SELECT intake_id, coalesce(fault, if(ok, 'inserted', 'duplicate_id_card')) AS outcome,
    if(ok, row_number() OVER (PARTITION BY ok ORDER BY intake_id)
        + (SELECT coalesce(max(customer_id), 0) FROM bank_customers), NULL) AS customer_id,
    full_name, if(ok, born, NULL) AS dob, id_card, if(ok, {NOW}, NULL) AS created_at
FROM decided
"""


def book_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Insert loans for valid requests and return the outcome of each request."""
    requests = read_table(spark, folder, LOAN_INTAKE)
    return create_scratch_warehouse(spark, folder).run(
        "book", intake.book_new_loans, requests
    )


def _json_decimal_sql(key: str, precision: int) -> str:
    cast_expr = f"TRY_CAST(TRY_CAST(doc ->> '{key}' AS DECIMAL(38, 2)) AS DECIMAL({precision}, 2))"
    return f"if(regexp_full_match(doc ->> '{key}', {PLAIN_NUMBER}), {cast_expr}, NULL)"


BOOK_NEW_LOANS_SQL = f"""
WITH typed AS (
    SELECT *, doc ->> 'loan_type' AS loan_type,
        {_json_decimal_sql("loan_amount", 18)} AS loan_amount, {_json_decimal_sql("interest_rate", 5)} AS interest_rate,
        {strict_date_sql("(doc ->> 'start_date')")} AS start_date,
        {strict_date_sql("(doc ->> 'due_date')")} AS due_date,
        if(list_contains(json_keys(doc), 'status'), doc ->> 'status', 'active') AS status
    FROM {LOAN_REQUESTS}
), decided AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN customer_id IS NULL
            OR list_count(doc ->> ['loan_amount', 'interest_rate', 'start_date', 'due_date']) < 4
            THEN 'missing_value'
        WHEN loan_amount IS NULL OR interest_rate IS NULL OR start_date IS NULL OR due_date IS NULL
            OR length(loan_type) > 50 OR length(status) > 20 THEN 'invalid_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN 'unknown_customer'
        ELSE 'booked'
    END AS outcome
    FROM typed
), booked AS (
    SELECT row_number() OVER (ORDER BY intake_id)
        + (SELECT coalesce(max(loan_id), 0) FROM bank_loan_accounts) AS loan_id,
        * EXCLUDE (doc, outcome)
    FROM decided WHERE outcome = 'booked'
)
FROM (SELECT intake_id, outcome FROM decided) LEFT JOIN booked USING (intake_id)
"""
