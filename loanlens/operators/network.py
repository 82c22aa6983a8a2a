"""Exposure to groups of customers who are connected through shared contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.lending import is_open
from loanlens.functions.money import TOTAL
from loanlens.operators.rollups import join_customer_measures
from loanlens.plans.components import connected_components
from loanlens.plans.joins import lookup
from loanlens.sources.portfolio import Portfolio


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting customers who share a phone number or an email address.

    Customers sharing a contact link only to their minimum customer_id, so n customers give n edges.
    """
    phone = F.regexp_replace("phone", "[^0-9]", "")
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    contacts = customers.select(
        F.col("customer_id").alias("b"),
        F.posexplode(F.array(phone, email)).alias("kind", "contact"),
    ).filter(F.col("contact") != "")
    shared_contacts = (
        contacts.groupBy("contact", "kind")
        .agg(F.min("b").alias("a"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup(contacts, shared_contacts, ["contact", "kind"]).select("a", "b")


def connected_borrower_exposure(book: Portfolio) -> DataFrame:
    """Return each customer's own and group open principal. group_id is the lowest member id."""
    members = connected_components(build_contact_edges(book.customers)).toDF(
        "customer_id", "component"
    )
    principal = (
        book.loans.filter(is_open())
        .groupBy("customer_id")
        .agg(F.sum("loan_amount").cast(TOTAL).alias("own_principal"))
    )
    groups = (
        join_customer_measures(members, principal)
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("own_principal").alias("group_principal"),
        )
    )
    return (
        join_customer_measures(book.customers.select("customer_id"), principal)
        .join(lookup(members, groups, "component"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "own_principal",
            F.coalesce("group_principal", "own_principal").alias("group_principal"),
        )
    )
