"""One master record for each real company, whatever number of customer ids it was entered under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martgraph.operators.graph import bipartite_components
from martgraph.plans.history import company_keys
from martgraph.session import new_run_dir
from martgraph.sources.tables import Feeds

MASTER_COLUMNS = ["customer_name", "segment", "email", "phone", "region_id", "partner_id"]


def company_of_customer(customers: DataFrame) -> DataFrame:
    """(customer_id, master_id) for every customer id.

    Ids that share an e-mail, or a name and region, are the same company, directly or through a chain of such
    ids; the smallest id is the master. Ids are linked through what they share, never pair by pair.
    """
    by_email, by_name = company_keys(customers)
    shared = (by_email.withColumn("match_key", F.concat(F.lit("email "), "match_key"))
              .unionByName(by_name.withColumn("match_key", F.concat(F.lit("name "), "match_key"))))
    return (bipartite_components(shared, "customer_id", "match_key", nodes=customers.select("customer_id"))
            .withColumnRenamed("component", "master_id"))


def customer_master(customers: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per company: its ids, and the newest non-NULL value of each column over all their versions."""

    def newest(column: str) -> F.Column:
        """Of values written at the same time, the one of the smallest id counts."""
        written = F.struct(-F.unix_micros("updated_at"), "customer_id")
        return F.min_by(column, F.when(F.col(column).isNotNull(), written)).alias(column)

    return (customers.join(masters, "customer_id").groupBy("master_id")
            .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), *map(newest, MASTER_COLUMNS)))


# ----------------------------------------------------------------------------- jobs over a folder

def customer_master_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the table from customer ids to companies and returns the master records."""
    customers = Feeds(spark, base_dir).customers
    path = new_run_dir(spark, "company_of_customer")
    company_of_customer(customers).write.parquet(path)
    masters = spark.read.schema("customer_id string, master_id string").parquet(path)
    return customer_master(customers, masters)
