"""Codes for rows that were delivered without one, proposed from similar area names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parsing import WHITE_SPACE
from panelkit.operators.areas import composed
from panelkit.sources.sinks import stash

LEAST_SIMILARITY = 0.8


def plain_name(name: str) -> Column:
    """A name in lower case and composed Unicode form, without surrounding white space; null if nothing is left."""
    return F.nullif(F.btrim(composed(F.lower(name)), F.lit(WHITE_SPACE)), F.lit(""))


def _pieces(name: str, edits: str) -> Column:
    """The name cut into one piece more than it may have edits, with the place of each.

    However the edits fall, one piece stays whole, moved by no more places than there are edits.
    """
    cut = f"cast(floor(char_length({name}) * i / ({edits} + 1)) AS int)"
    end = f"cast(floor(char_length({name}) * (i + 1) / ({edits} + 1)) AS int)"
    return F.expr(
        f"transform(sequence(0, {edits}), i -> struct({cut} AS place, substring({name}, {cut} + 1, {end} - {cut}) AS piece))"
    )


def _substrings(name: str, longest: int) -> Column:
    """All substrings of up to ``longest`` characters with their places."""
    sizes = f"sequence(1, least({longest}, char_length({name}) - at))"
    starts = f"sequence(0, char_length({name}) - 1)"
    return F.expr(
        f"flatten(transform({starts}, at -> transform({sizes}, size -> struct(at AS place, substring({name}, at + 1, size) AS piece))))"
    )


def similar_names(names: DataFrame, known: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of ``names.name`` and ``known.known`` with a similarity of at least ``least``.

    Similarity is 1 minus the edits (characters inserted, deleted or replaced) per character of the longer
    name. Only names that share a piece at about the same place are compared, which loses no pair.
    """
    longest_piece = int(1 / (1 / least - 1)) + 1
    edits = F.floor(F.char_length("known") * (1 / least - 1) + 1e-9).cast("int")
    pieces = known.withColumn("edits", edits).select("known", "edits", F.inline(_pieces("known", "edits")))
    parts = names.select("name", F.inline(_substrings("name", longest_piece)))
    shared = parts.toDF("name", "at", "piece").join(pieces, "piece").where(F.abs(F.col("at") - F.col("place")) <= F.col("edits"))
    longer = F.greatest(F.char_length("name"), F.char_length("known"))
    pairs = shared.select("name", "known").distinct()
    similar = pairs.withColumn("similarity", 1 - F.levenshtein("name", "known") / longer)
    return similar.where(F.col("similarity") >= least)


def codes_for_names(unnamed: DataFrame, areas: DataFrame, name_col: str, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Per name of the rows without a code: their number, and the codes of the areas with the most similar name.

    ``areas`` has an ``area_code`` and an ``area_name``. Names compare as :func:`plain_name` gives them. Names
    without a similar area keep an empty list, as true aggregates should.
    """
    counted = unnamed.groupBy(name_col).agg(F.count("*").alias("rows")).select(plain_name(name_col).alias("name"), "rows")
    names = stash(counted.where("name is not null").groupBy("name").agg(F.sum("rows").alias("rows")), "unnamed")
    by_name = areas.select(plain_name("area_name").alias("known"), "area_code").where("known is not null")
    known = stash(by_name.groupBy("known").agg(F.collect_set("area_code").alias("codes")), "known-names")
    found = similar_names(names, known.select("known"), least).join(known, "known")
    per_similarity = found.groupBy("name", "similarity").agg(F.flatten(F.collect_list("codes")).alias("codes"))
    best = per_similarity.groupBy("name").agg(F.max(F.struct("similarity", F.array_sort("codes").alias("codes"))).alias("best"))
    return names.join(best, "name", "left").select(
        "name", "rows", "best.similarity", F.coalesce("best.codes", F.array().cast("array<string>")).alias("proposed_codes")
    )
