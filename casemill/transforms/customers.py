"""Customer history (SCD Type 2), point-in-time lookups and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    when,
)

from casemill.functions.customers import clean_email
from casemill.operators.components import connected_components
from casemill.operators.ordered import as_of_join, versions
from casemill.operators.skew import join_many_to_one
from casemill.session import materialize, scratch_tables
from casemill.transforms.local import transform_customers

TRACKED_COLUMNS = ("region", "customer_type")
MIN_PHONE_DIGITS = 7


def history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change in a customer's normalized region or type."""
    customers = transform_customers(raw_customers, keep=["extracted_at"])
    versions_df = versions(
        customers, "customer_uuid", "extracted_at", "record_no", TRACKED_COLUMNS
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())


def join_customers_as_of_extract(
    raw_complaints: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Join each complaint record to its customer's latest record as of that extract. Unmatched rows get nulls."""
    join_cols = ("customer_uuid", "extracted_at", "record_no")
    customers = transform_customers(raw_customers, keep=["extracted_at"]).select(
        *join_cols, *TRACKED_COLUMNS
    )
    joined_df = as_of_join(raw_complaints.select(*join_cols), customers, *join_cols)
    customer_cols = [f"state.{name}" for name in TRACKED_COLUMNS]
    return joined_df.select(
        "record_no", col("state.record_no").alias("customer_record_no"), *customer_cols
    )


def _extract_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per valid email or phone in each record. Only emails contain an @, so the two never collide."""
    email = clean_email("email")
    digits = regexp_replace("phone", "[^0-9]+", "")
    contacts = array(
        when(email.contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    return customers.select(
        "record_no", "customer_uuid", explode(contacts).alias("contact")
    ).dropna()


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer keys that are transitively connected by shared emails or phone numbers.

    Customers sharing a contact are linked only to the smallest key among them. This gives the same components
    as linking all pairs, with one edge per record even for a placeholder address that millions share.
    """
    customers = raw_customers.where(col("customer_uuid").isNotNull())
    with scratch_tables(customers.sparkSession) as save_scratch:
        contacts = save_scratch(_extract_contacts(customers))
        key_bounds = contacts.groupBy("contact").agg(
            F.min("customer_uuid").alias("a"), F.max("customer_uuid").alias("last")
        )
        shared_contacts = key_bounds.where(col("a") != col("last")).drop("last")
        edges = join_many_to_one(
            contacts, shared_contacts, "contact", spread_by=["record_no"]
        )
        members = connected_components(
            edges.select("a", col("customer_uuid").alias("b")), save_scratch
        )
        clusters = members.groupBy("component").agg(
            F.min("node").alias("smallest"), count("*").alias("size")
        )
        assignments = materialize(
            join_many_to_one(members, clusters, "component", spread_by=["node"]),
            "clusters",
        )

    customer_keys = customers.select("customer_uuid").distinct()
    return customer_keys.join(
        assignments, col("customer_uuid") == col("node"), "left"
    ).select(
        "customer_uuid",
        coalesce("smallest", "customer_uuid").alias("cluster_uuid"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
