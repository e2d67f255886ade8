"""Text matching expressions.

Stop and route search is a substring match of many typed texts against many
names.  A LIKE condition between two tables can only run as a nested loop, so
the matchers here turn it into equi-joins: every name is indexed by all of its
substrings, and a typed text looks up its longest literal piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space, as a rider's typing is trimmed.
_EDGE_WS = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def substrings(text: Column) -> Column:
    """Array of every non-empty substring of ``text`` (duplicates possible)."""
    n = F.length(text)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda start: F.transform(
            F.sequence(F.lit(1), F.greatest(n - start + 1, F.lit(1))),
            lambda ln: F.substring(text, start, ln))))


def substring_index(names: DataFrame, name_col: str, key_col: str = "piece", with_empty: bool = False) -> DataFrame:
    """Index distinct names by each of their distinct substrings: ``(piece, name)``.

    ``name_col`` must already hold the normalised (for example lower-cased)
    text to search in.  Names are short, so the index is a bounded multiple of
    the distinct names.  ``with_empty`` also indexes every name under the
    zero-length substring, so an empty text finds every name by the same join.
    """
    n = F.col(name_col)
    pieces = F.array_distinct(substrings(n))
    if with_empty:
        pieces = F.array_union(pieces, F.array(F.substring(n, 1, 0)))
        kept = names.select(name_col).where(n.isNotNull())
    else:
        kept = names.select(name_col).where(n.isNotNull() & (F.length(n) > 0))
    return kept.distinct().select(F.explode(pieces).alias(key_col), name_col)


def longest_literal_piece(pattern: Column) -> Column:
    """Longest run of a LIKE pattern free of ``%`` and ``_`` (empty if none)."""
    pieces = F.split(pattern, "[%_]")
    return F.coalesce(
        F.try_element_at(F.array_sort(F.filter(pieces, lambda p: F.length(p) > 0),
                                  lambda a, b: F.length(b) - F.length(a)), F.lit(1)),
        F.lit(""))


def like_contains_pattern(fragment: Column) -> Column:
    """``'%' || fragment || '%'`` with backslashes made literal, so only ``%`` and ``_`` are special."""
    return F.concat(F.lit("%"), F.replace(fragment, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def contains_match(terms: DataFrame, term_key: str, names: DataFrame, name_key: str, wildcards: bool,
                   empty_matches_all: bool = False) -> DataFrame:
    """All ``(term_key, name_key)`` pairs where the name contains the term.

    Both inputs hold already-normalised text (for example lower-cased and
    trimmed).  With ``wildcards`` the term is a LIKE fragment: ``%`` matches
    any run and ``_`` any single character, as in
    ``name LIKE '%' || term || '%'``.  Without, it is a literal substring, and
    the empty term matches nothing unless ``empty_matches_all``.

    The join is an equi-join of each term's longest literal piece against a
    substring index of the distinct names, verified by the exact predicate;
    terms made only of wildcards join on the name length they require.  No
    term is ever compared with every name.
    """
    t = terms.select(F.col(term_key).alias("_tkey")).where(F.col("_tkey").isNotNull()).distinct()
    nm = names.select(F.col(name_key).alias("_nkey")).where(F.col("_nkey").isNotNull()).distinct()
    if not wildcards:
        index = substring_index(nm, "_nkey", "_piece", with_empty=empty_matches_all)
        if not empty_matches_all:
            t = t.where(F.length("_tkey") > 0)
        hits = t.join(index, F.col("_tkey") == F.col("_piece")).select("_tkey", "_nkey")
        return hits.select(F.col("_tkey").alias(term_key), F.col("_nkey").alias(name_key))
    index = substring_index(nm, "_nkey", "_piece")
    pattern = like_contains_pattern(F.col("_tkey"))
    t = t.withColumn("_piece", longest_literal_piece(F.col("_tkey")))
    by_piece = (t.where(F.length("_piece") > 0).join(index, "_piece")
                .where(F.like(F.col("_nkey"), pattern)).select("_tkey", "_nkey"))
    # Terms made only of wildcards: '%' + term + '%' matches any name with at
    # least as many characters as the term has '_' marks.
    bare = (t.where(F.length("_piece") == 0)
            .withColumn("_need", F.length(F.regexp_replace("_tkey", "%", ""))))
    lengths = nm.select("_nkey", F.explode(F.sequence(F.lit(0), F.length("_nkey"))).alias("_need"))
    by_length = bare.join(lengths, "_need").where(F.like(F.col("_nkey"), pattern)).select("_tkey", "_nkey")
    return by_piece.unionByName(by_length).select(F.col("_tkey").alias(term_key), F.col("_nkey").alias(name_key))


def rarer_first(pairs: DataFrame, first: str, second: str, matches: DataFrame) -> DataFrame:
    """Pairs of texts as ``rarer, commoner, in_order``: the text with fewer rows in ``matches`` comes first.

    ``matches`` has a ``term`` column.  A join that starts from the rarer text
    lists few rows for each pair, even where the other text, such as a bare
    ``%``, matches everything.  ``in_order`` tells whether the rarer text is
    the pair's first.  Pairs with a text that matches nothing are left out.
    """
    counts = matches.groupBy("term").agg(F.count("*").alias("n"))
    for text in (first, second):
        pairs = pairs.join(counts.select(F.col("term").alias(text), F.col("n").alias(f"{text}_n")), text)
    in_order = F.col(f"{first}_n") <= F.col(f"{second}_n")
    return pairs.select(F.when(in_order, F.col(first)).otherwise(F.col(second)).alias("rarer"),
                        F.when(in_order, F.col(second)).otherwise(F.col(first)).alias("commoner"), in_order.alias("in_order"))
