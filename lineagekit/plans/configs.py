"""Jobs over job configuration documents (`job_configs`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.operators.jsondoc import key_lookup, settings, string_values
from lineagekit.operators.order import saved
from lineagekit.sources.tables import job_configs, object_nodes


def latest_configs(configs: DataFrame) -> DataFrame:
    """Per job_name (non-null), the latest document; ties go to the larger config_id."""
    return (configs.filter(F.col("job_name").isNotNull())
            .groupBy("job_name")
            .agg(F.max_by(F.struct("config_id", "doc"), F.struct("updated_at", "config_id")).alias("r"))
            .select("job_name", "r.config_id", "r.doc"))


def config_owner_by_job(configs: DataFrame, key: str = "owner") -> DataFrame:
    latest = latest_configs(configs)
    owners = key_lookup(latest, "config_id", "doc", key).withColumnRenamed("value", key)
    return latest.select("job_name", "config_id").join(owners, "config_id").select(
        "job_name", "config_id", key)


def job_object_usage(configs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Catalog objects that the latest configuration of each job names: job_name, config_id, object, n_mentions."""
    named = (string_values(latest_configs(configs), "doc").groupBy("job_name", "config_id", F.col("value").alias("object"))
             .agg(F.count("*").alias("n_mentions")))
    return named.join(nodes.select(F.col("id").alias("object")).distinct(), "object", "left_semi").select(
        "job_name", "config_id", "object", "n_mentions")


def config_changes(configs: DataFrame) -> DataFrame:
    """Settings in which a job's configuration differs from the one before it.

    Configurations follow each other by updated_at, then config_id; those without a job name or with an invalid
    document are passed over. One row for each path (see `document_settings`): job_name, config_id, previous_id,
    path, change (added, removed or changed), old_value and new_value.
    """
    named = configs.filter(F.col("job_name").isNotNull()).select("job_name", "config_id", "updated_at", settings("doc").alias("settings"))
    valid = saved(named.filter("settings is not null"), "settings")
    # Ids are put in order day by day, and the first of a day follows the last of an earlier one, so a job
    # with very many configurations is spread over many tasks.
    ids = valid.select("job_name", "config_id", "updated_at", F.to_date("updated_at").alias("day"))
    last = ids.groupBy("job_name", "day").agg(F.max_by("config_id", F.struct("updated_at", "config_id")).alias("last"))
    earlier = last.select("job_name", "day", F.lag("last").over(Window.partitionBy("job_name").orderBy("day")).alias("earlier"))
    within = Window.partitionBy("job_name", "day").orderBy("updated_at", "config_id")
    order = (ids.withColumn("previous", F.lag("config_id").over(within)).join(earlier, ["job_name", "day"])
             .select("config_id", F.coalesce("previous", "earlier").alias("previous_id")).filter("previous_id is not null"))
    both = (valid.drop("updated_at").join(order, "config_id")
            .join(valid.select(F.col("config_id").alias("previous_id"), F.col("settings").alias("old")), "previous_id"))
    pairs = F.map_zip_with("old", "settings", lambda _, old, new: F.struct(old.alias("old"), new.alias("new")))
    changed = F.map_filter(pairs, lambda _, p: ~p["old"]["same"].eqNullSafe(p["new"]["same"]))
    return both.select("job_name", "config_id", "previous_id", F.explode(changed).alias("path", "p")).select(
        "job_name", "config_id", "previous_id", "path",
        F.when(F.col("p.old").isNull(), "added").when(F.col("p.new").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("p.old.value").alias("old_value"), F.col("p.new.value").alias("new_value"))


def json_key_lookup_job(spark: SparkSession, tables_dir: str, key: str = "owner") -> DataFrame:
    return key_lookup(job_configs(spark, tables_dir), "config_id", "doc", key)


def config_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config_owner_by_job(job_configs(spark, tables_dir))


def job_object_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_object_usage(job_configs(spark, tables_dir), object_nodes(spark, tables_dir))


def config_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config_changes(job_configs(spark, tables_dir))
