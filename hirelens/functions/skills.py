"""Skill normalisation: outer white space removed, lower-cased, aliases mapped.

An alias table of bounded size is inlined into the plan as a map literal, so
normalising a posting's skill list is a narrow, in-row projection: no join and
no regrouping of mentions by posting. Beyond the bound the alias table is
joined like any other table (Catalyst chooses broadcast or shuffle from its
size estimate), and skill sets are rebuilt with one aggregation per distinct list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import split_pieces, strip_ws

# Largest alias table that is inlined as a map literal in the query plan. A
# literal map is searched key by key, so the bound also caps lookup cost.
MAX_INLINE_ALIASES = 1_000


def clean_skill(c: Column) -> Column:
    """Strip outer Unicode white space and lower-case one skill piece."""
    return F.lower(strip_ws(c))


class SkillNormalizer:
    """Normalises skill pieces through an alias table.

    ``aliases`` has columns ``alias`` (already trimmed and lower-case, unique)
    and ``skill`` (its canonical form). An alias matches a whole skill only.
    """

    def __init__(self, aliases: DataFrame | None, max_inline: int = MAX_INLINE_ALIASES):
        self.aliases = aliases
        self.mapping: Column | None = None
        if aliases is None:
            self.mapping = F.create_map().cast("map<string,string>")
            return
        # Fetch at most max_inline + 1 rows: the driver never receives more than
        # the bound, whatever the size of the table.
        rows = aliases.select("alias", "skill").limit(max_inline + 1).collect()
        if len(rows) <= max_inline:
            keys = [r["alias"] for r in rows]
            values = [r["skill"] for r in rows]
            if keys:
                self.mapping = F.map_from_arrays(F.lit(keys), F.lit(values))
            else:
                self.mapping = F.create_map().cast("map<string,string>")

    @property
    def inline(self) -> bool:
        return self.mapping is not None

    def column(self, piece: Column) -> Column:
        """Normalised skill of one piece (inline alias map only)."""
        if self.mapping is None:
            raise RuntimeError("alias table too large to inline; use the DataFrame methods")
        cleaned = clean_skill(piece)
        return F.coalesce(F.try_element_at(self.mapping, cleaned), cleaned)

    def normalized_pieces(self, skills: Column) -> Column:
        """Every piece of a comma-separated list, normalised; empty pieces stay ''.

        The list is lower-cased once and split at plain commas, and the pieces are
        stripped after that: a pattern for commas with white space around them would
        be tried at every character.
        """
        if self.mapping is None:
            raise RuntimeError("alias table too large to inline; use the DataFrame methods")
        pieces = F.transform(split_pieces(F.lower(skills)), strip_ws)
        return F.transform(pieces, lambda x: F.coalesce(F.try_element_at(self.mapping, x), x))

    def normalize(self, df: DataFrame, column: str = "skill") -> DataFrame:
        """Replace ``column`` (one skill piece per row) by its normalised form."""
        if self.inline:
            return df.withColumn(column, self.column(F.col(column)))
        cols = df.columns
        cleaned = df.withColumn(column, clean_skill(F.col(column)))
        aliases = self.aliases.select(
            F.col("alias").alias("__alias"), F.col("skill").alias("__canonical")
        )
        joined = cleaned.join(aliases, cleaned[column] == aliases["__alias"], "left")
        return joined.select(
            *[
                F.coalesce(F.col("__canonical"), F.col(column)).alias(column) if c == column else F.col(c)
                for c in cols
            ]
        )

    def with_skill_set(
        self, df: DataFrame, skills_col: str = "job_skills", out: str = "skill_set"
    ) -> DataFrame:
        """Add the posting's distinct, non-empty normalised skills, sorted by code point.

        A null skills list gives null.
        """
        if self.inline:
            normalised = self.normalized_pieces(F.col(skills_col))
            skill_set = F.sort_array(F.array_distinct(F.array_remove(normalised, "")))
            return df.withColumn(out, skill_set)
        # Equal texts have equal skill sets, so each distinct text is normalised once and
        # looked up by itself: no row number has to stay the same when a task is repeated.
        texts = df.select(F.col(skills_col).alias("__text")).where(F.col("__text").isNotNull()).distinct()
        pieces = texts.select("__text", F.explode(split_pieces("__text")).alias("skill"))
        normalised = self.normalize(pieces, "skill")
        sets = normalised.groupBy("__text").agg(
            F.array_sort(F.collect_set(F.when(F.col("skill") != "", F.col("skill")))).alias("__set")
        )
        joined = df.join(sets, df[skills_col] == sets["__text"], "left")
        return joined.select(*[c for c in df.columns if c != out], F.col("__set").alias(out))
