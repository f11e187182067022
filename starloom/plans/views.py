"""Catalog access for users: model tables as SQL views, and namespace lifecycle.

``register_model_views`` puts every table of the upsert star schema and of
the immigration model under its name, so users can write their own SQL;
``sql_over_views`` shows that by counting each view with Spark SQL.
``table_lifecycle`` resets a namespace of typed warehouse tables, loads the
staging tables and lists every table with its columns and row count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import immigration, music, star
from starloom.sources import tables
from starloom.sources.catalog import list_tables, register_views, reset_namespace
from starloom.sources.schemas import WAREHOUSE_SPECS
from starloom.session import new_run_dir

STAR_VIEWS = ["songs", "artists", "users", "time", "songplays"]
MODEL_VIEWS = ["arrivals", "country", "port", "state", "airport", "city"]


def register_model_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the star and immigration model tables as temporary views."""
    star_tables = {
        "songs": music.songs_upsert(spark, data_dir),
        "artists": music.artists_upsert(spark, data_dir),
        "users": music.users_upsert(spark, data_dir),
        "time": music.time_upsert(spark, data_dir),
        "songplays": music.songplays_upsert(spark, data_dir),
    }
    return register_views({**star_tables, **immigration.model_tables(spark, data_dir)})


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model views, then count each one with SQL."""
    names = register_model_views(spark, data_dir)
    text = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM `{n}`" for n in names
    )
    return spark.sql(text)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse namespace, load its staging tables, list every table.

    One row per table column: table_name, position, column_name, data_type,
    and the table's row_count after loading.
    """
    namespace = f"starloom_lifecycle_{uuid.uuid4().hex[:8]}"
    reset_namespace(spark, namespace, new_run_dir(spark, namespace), WAREHOUSE_SPECS.values())
    star.build_staging_songs(tables.song_records(spark, data_dir)).write.insertInto(
        f"`{namespace}`.`staging_songs`", overwrite=True
    )
    star.build_staging_events(tables.listen_log(spark, data_dir)).write.insertInto(
        f"`{namespace}`.`staging_events`", overwrite=True
    )
    listing = list_tables(spark, namespace)
    counts = [
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_SPECS
    ]
    from functools import reduce

    all_counts = reduce(DataFrame.unionByName, counts)
    return listing.join(all_counts, "table_name").select(
        "table_name", "position", "column_name", "data_type", "row_count"
    )
