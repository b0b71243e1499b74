"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard given by its id. The largest groups
choose first, each the fullest shard that takes it whole. In each round the other groups move to the shard
where most of their members already are, among those with room, as many as fit. Groups that are left after
the rounds go to any shard with room, largest first. Groups larger than a shard are split before they start, and
groups that no shard has room for any more are split last, into as few parts as the free room allows.
Unlinked documents fill the shards that are short. Shards differ by at most one row.

Null texts count as empty, and so are linked with each other. Repeated rows take a place each. An empty
table gives an empty result. The driver sees one row for each shard and size of group, and
at most 20 large groups for each shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyforge.llm.documents import staged


def _table(spark, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))  # one row for each shard


def _ranked(rows: DataFrame, key: list[str], order: str, pieces: int) -> DataFrame:
    """``rows`` with their ``rank`` from 0 among those of equal key, counted in pieces that fit a task."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(pieces)))
    counts = rows.groupBy(*key, "part").agg(F.count("*").alias("rows"))
    before = counts.select(*key, "part", (F.sum("rows").over(W.partitionBy(*key).orderBy("part")) - F.col("rows")).alias("before"))
    within = F.row_number().over(W.partitionBy(*key, "part").orderBy(order)) - 1
    ranked = rows.withColumn("within", within).join(before, [*key, "part"])
    return ranked.withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within")


def fewest_parts(groups: dict[int, int], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """(group, first row, end, shard) for each part of groups of the given sizes: as many rows as fit go to the emptiest
    shard, the rest to the fullest that takes it whole. ``room`` is used up; it must suffice for all groups."""
    parts = []
    for group, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        start = 0
        while start < size:
            fitting = [s for s in room if room[s] >= size - start]
            shard = min(fitting, key=room.get) if fitting else max(room, key=room.get)
            end = min(size, start + room[shard])
            parts.append((group, start, end, shard))
            room[shard] -= end - start
            start = end
    return parts


def find_homes(members: DataFrame, room: dict[int, int], pieces: int, rounds: int = 5) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """(group, home) for the groups of ``members`` (columns ``group``, ``label``) that a shard takes as a whole, and
    the parts of the others; ``label`` is the shard in which a member starts, ``room`` the rows that each shard takes."""
    spark, room = members.sparkSession, dict(room)
    votes = members.groupBy("group", "label").agg(F.count("*").alias("votes"))
    total = members.groupBy("group").agg(F.count("*").alias("n"))
    votes = staged(votes.join(total, "group"), "shard-votes")
    is_large = F.col("n") * 20 > max(room.values())
    first = []
    for r in sorted(votes.filter(is_large).select("group", "n").distinct().collect(), key=lambda r: (-r["n"], r["group"])):
        if fitting := [s for s in room if room[s] >= r["n"]]:
            home = min(fitting, key=lambda s: room[s])
            room[home] -= r["n"]
            first.append((r["group"], home))
    sizes = votes.select("group", "n").distinct()
    homes, votes = [spark.createDataFrame(first, "group long, home int")], votes.filter(~is_large)
    for turn in range(rounds + 1):
        free = votes
        for found in homes[1:]:
            free = free.join(found, "group", "left_anti")
        if turn < rounds:
            choices = free.join(_table(spark, list(room.items()), "label int, room long"), "label").filter("n <= room")
            wished = choices.groupBy("group", "n").agg(F.max(F.struct("votes", F.hash("group", "label").alias("tie"), "label"))["label"].alias("wish"))
        else:
            wished = free.select("group", "n", F.lit(-1).alias("wish")).distinct()  # any shard will do
        wished = staged(wished, "shard-wishes")
        taken = []
        for r in sorted(wished.groupBy("wish", "n").count().collect(), key=lambda r: (-r["n"], r["wish"])):
            start = 0
            for s in [r["wish"]] if r["wish"] >= 0 else sorted(room, key=lambda s: -room[s]):
                if fits := min(r["count"] - start, room[s] // r["n"]):
                    taken.append((r["wish"], r["n"], start, start + fits, s))
                    room[s] -= fits * r["n"]
                    start += fits
        if taken:
            places = _table(spark, taken, "wish int, n long, start long, end long, home int")
            ranked = _ranked(wished, ["wish", "n"], "group", pieces).join(places, ["wish", "n"])
            homes.append(staged(ranked.filter("rank >= start and rank < end").select("group", "home"), "shard-homes"))
    homes = reduce(DataFrame.unionByName, homes)
    # Each group that is left is larger than any free room, and all of them fit the free room together: they are fewer than the shards.
    left = sizes.join(homes, "group", "left_anti").collect()
    return homes, fewest_parts({r["group"]: r["n"] for r in left}, room)


def even_shards(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text",
                rows_in_task: int = 1000) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every document; slots count from 0 in each shard."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    base = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    base = staged(base.withColumn("label", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")), "shard-rows")
    n = base.count()
    target = {s: n // n_shards + (s < n % n_shards) for s in range(n_shards)}
    pieces = max(1, -(-n // rows_in_task))
    key = ["text_hash", "size", "text_crc32"]
    copies = base.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")
    linked = base.join(copies, key, "left").withColumn("group", F.when(F.col("copies") > 1, F.xxhash64(*key)))
    too_large = F.coalesce(F.col("copies") > target[0], F.lit(False))
    split = _ranked(linked.filter(too_large), ["group"], "id", pieces)
    split = split.withColumn("group", F.xxhash64("group", F.floor(F.col("rank") / max(1, n // n_shards)))).drop("rank")
    linked = staged(linked.filter(~too_large).unionByName(split).drop("copies", "text_hash"), "shard-groups")
    homes, parts = find_homes(linked.filter("group is not null").select("group", "label"), target, pieces)
    if parts:
        cut = [group for group, *_ in parts]
        is_cut = F.coalesce(F.col("group").isin(cut), F.lit(False))
        ranges = _table(spark, parts, "group long, start long, end long, home int")
        rows = _ranked(linked.filter(is_cut), ["group"], "id", pieces).join(ranges, "group").filter("rank >= start and rank < end")
        placed = linked.filter(~is_cut).join(homes, "group", "left").unionByName(rows.drop("rank", "start", "end"))
    else:
        placed = linked.join(homes, "group", "left")
    placed = placed.select(
        "id", "size", "text_crc32", F.coalesce("home", "label").alias("label"), F.col("home").isNull().alias("loose"), F.coalesce("group", F.xxhash64("id")).alias("place"))

    # Number the rows of each shard, groups with a home first, in pieces that fit a task.
    pieces = max(1, -(-n // (n_shards * rows_in_task)))
    placed = staged(placed.withColumn("piece", F.pmod("place", F.lit(pieces)).cast("int")), "shard-placed")
    return _numbered(spark, placed, target).withColumnRenamed("id", id_column)


def _numbered(spark, placed: DataFrame, target: dict[int, int]) -> DataFrame:
    key = ["label", "loose", "piece"]
    counts = placed.groupBy(*key).agg(F.count("*").alias("rows"))
    before = counts.select(*key, (F.sum("rows").over(W.partitionBy("label").orderBy("loose", "piece")) - F.col("rows")).alias("before"))
    within = F.row_number().over(W.partitionBy(*key).orderBy("place", "id", "text_crc32")) - 1
    rows = placed.withColumn("within", within).join(before, key).withColumn("slot", F.col("before") + F.col("within"))

    have = {r["label"]: r["rows"] for r in counts.groupBy("label").agg(F.sum("rows").alias("rows")).collect()}
    over, spare, gaps, filled = [], 0, [], 0
    for s in target:
        own = have.get(s, 0)
        over.append((s, target[s], spare))
        spare += max(0, own - target[s])
        if own < target[s]:
            gaps.append((s, own, filled, filled + target[s] - own))
            filled += target[s] - own
    rows = rows.join(_table(spark, over, "label int, target long, spare long"), "label")
    number = F.when(F.col("slot") >= F.col("target"), F.col("spare") + F.col("slot") - F.col("target"))
    # The spare row with each number goes to the gap that covers it.
    shard, slot = F.col("label"), F.col("slot")
    for s, own, first, last in gaps:
        here = (number >= first) & (number < last)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, number - first + own).otherwise(slot)
    return rows.select("id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
