"""Spread records over shards of near-equal size through fixed virtual slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.common import text_key
from hirelens.plans.workspace import stored

# The number of virtual slots never changes, so a record's slot never does.
SLOTS = 4096


def virtual_slot(*key: Column) -> Column:
    """The fixed slot of a record, from its key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def assign_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (``virtual_slot``, ``shard``) with near-equal bytes per shard.

    ``sizes`` has ``virtual_slot`` and ``bytes``, at most one row per slot.
    Without a ``previous`` map, slots are placed from the largest down, each in
    the shard with the fewest bytes so far. With one, every shard keeps its slots
    up to an equal share of all bytes and only the others are placed anew, so a
    new shard is filled without moving what can stay. The map has a fixed number
    of rows however many records there are, and is worked out in one row.
    """
    share = sizes.agg(F.ceil(F.sum("bytes") / shards).alias("share"))
    if previous is None:
        held = sizes.select("virtual_slot", "bytes", F.lit(None).cast("int").alias("shard"))
    else:
        in_order = Window.partitionBy("shard").orderBy("virtual_slot")
        held = (
            sizes.join(previous.select("virtual_slot", "shard"), "virtual_slot", "left")
            .join(F.broadcast(share))
            .withColumn("upto", F.sum("bytes").over(in_order))
            .select(
                "virtual_slot",
                "bytes",
                F.when((F.col("shard") < shards) & (F.col("upto") <= F.col("share")), F.col("shard")).alias("shard"),
            )
        )
    stays = F.col("shard").isNotNull()
    by_shard = held.where(stays).groupBy("shard").agg(F.sum("bytes").alias("bytes"))
    loads = (
        sizes.sparkSession.range(shards)
        .select(F.col("id").cast("int").alias("shard"))
        .join(by_shard, "shard", "left")
        .agg(F.collect_list(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "shard")).alias("loads"))
    )
    moving = held.where(~stays).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("minus"), "virtual_slot"))).alias("moving")
    )
    nowhere = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def place(done: Column, slot: Column) -> Column:
        lightest = F.array_min(done["loads"])
        heavier = F.struct((lightest["bytes"] - slot["minus"]).alias("bytes"), lightest["shard"].alias("shard"))
        return F.struct(
            F.array_append(F.array_remove(done["loads"], lightest), heavier).alias("loads"),
            F.array_append(
                done["map"], F.struct(slot["virtual_slot"].alias("virtual_slot"), lightest["shard"].alias("shard"))
            ).alias("map"),
        )

    placed = loads.join(F.broadcast(moving)).select(
        F.inline(
            F.aggregate(
                "moving",
                F.struct(F.col("loads"), nowhere.alias("map")),
                place,
                lambda done: done["map"],
            )
        )
    )
    return held.where(stays).select("virtual_slot", "shard").union(placed)


def write_slot_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a map as a new version; earlier versions stay readable."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The given version of a stored map, or the newest."""
    versions = spark.read.parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).drop("version")


def shard_documents(
    docs: DataFrame,
    shards: int,
    map_folder: str,
    previous_version: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Documents are hashed into a fixed number of virtual slots, bytes are added up
    per slot, and a slot-to-shard map is stored in ``map_folder``: as version 1,
    or as the version after ``previous_version``, which it then changes as little
    as an equal share allows.

    Returns, per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text
    and 1 for the record), ``text_crc32``, ``shard``, ``slot`` (the record's
    place in its shard, from 0 without gaps) and ``virtual_slot``. A null text has
    no bytes and checksum 0. Rows with the same id and text share a virtual slot,
    each with a place of its own; rows with a null id are spread by their text.
    """
    text = F.col(text_column)
    records = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            virtual_slot(F.col(id_column), text_key(text)).alias("virtual_slot"),
        ),
        "shard-records",
    )
    sizes = stored(
        records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")),
        "shard-slot-sizes",
    )
    spark = docs.sparkSession
    if previous_version is None:
        previous, version = None, 1
    else:
        previous, version = read_slot_map(spark, map_folder, previous_version), previous_version + 1
    write_slot_map(assign_slots(sizes, shards, previous), map_folder, version)

    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    first_place = F.sum("rows").over(in_shard) - F.col("rows")
    slots = (
        read_slot_map(spark, map_folder, version)
        .join(sizes, "virtual_slot")
        .select("virtual_slot", "shard", first_place.alias("first_place"))
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(slots), "virtual_slot")  # one row per virtual slot
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("first_place") + F.col("place")).alias("slot"),
            "virtual_slot",
        )
    )
