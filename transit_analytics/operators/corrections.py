"""Stop names that a misspelt text may have meant.

A text of ``n`` characters is cut into one piece more than the edits allowed,
so at least one piece survives unchanged, moved by no more than that many
places.  Names are indexed by their pieces at those places for every length
that a text can have, which makes the search an equi-join; the edit distance is
then checked for what it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _pieces(text: Column, length: Column, shifts: range, edits: int) -> Column:
    """``length, part, piece`` of each of ``edits + 1`` parts of a text of that length, moved by each shift."""
    found = []
    for part in range(edits + 1):
        start = F.floor(length * part / (edits + 1)).cast("int")
        size = F.floor(length * (part + 1) / (edits + 1)).cast("int") - start
        found += [F.struct(length.cast("int").alias("length"), F.lit(part).alias("part"), F.when(start + shift >= 0, F.substring(
            text, start + shift + 1, size)).alias("piece")) for shift in shifts]
    return F.array(*found)


def suggest_corrections(texts: DataFrame, stops: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``typed, stop_name, edits``: every stop name within ``max_edits`` of each text.

    Texts and names are compared trimmed and in lower case; an edit inserts,
    deletes or replaces one character.  Empty texts and names are left out.
    """
    clean = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    typed = texts.select(clean("typed").alias("typed")).where(F.length("typed") > 0).distinct()
    names = stops.select(clean("stop_name").alias("stop_name")).where(F.length("stop_name") > 0).distinct()
    keys = typed.select("typed", F.explode(_pieces(F.col("typed"), F.length("typed"), range(1), max_edits)).alias("k"))
    length = names.select("stop_name", F.explode(F.sequence(F.greatest(F.length("stop_name") - max_edits, F.lit(1)),
                                                            F.length("stop_name") + max_edits)).alias("n"))
    index = length.select("stop_name", F.explode(F.array_distinct(
        _pieces(F.col("stop_name"), F.col("n"), range(-max_edits, max_edits + 1), max_edits))).alias("k"))
    pairs = keys.join(index.where("k.piece is not null"), "k").select("typed", "stop_name").distinct()
    return pairs.withColumn("edits", F.levenshtein("typed", "stop_name", max_edits)).where("edits >= 0")
