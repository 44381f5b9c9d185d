"""Brand names: cleaning, first-seen order, fuzzy best matches and canonical spellings.

Merge rule.  Distinct cleaned names are visited in first-seen order (earliest
capture time, ties by name).  Each name's best match is its most similar
other name at ratio >= 0.88.  A name is skipped when its best match was
already recorded; otherwise it is recorded with its best match.  Recorded
names are replaced by their best match once, without chaining.  In set form:
depth(w) is 0 when w has no best match or the match comes later, else
1 + depth(best(w)); w is remapped exactly when it has a match and an even
depth.  Depths come from pointer jumping, so no step visits names one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.text import clean_brand
from vitrine.operators.chains import chain_depth
from vitrine.operators.ranking import global_position
from vitrine.operators.rekey import rekey
from vitrine.operators.similarity import best_matches
from vitrine.session import ensure_checkpoint_dir, materialize



def clean_brand_names(interesses: DataFrame) -> DataFrame:
    """Each distinct raw spelling with its cleaned form."""
    raw = interesses.select("marca").where(F.col("marca").isNotNull()).distinct()
    return raw.select("marca", clean_brand(F.col("marca")).alias("marca_limpa"))


def first_seen_names(interesses: DataFrame) -> DataFrame:
    """Distinct cleaned names with first capture time and row count."""
    cleaned = interesses.where(F.col("marca").isNotNull()).select(
        clean_brand(F.col("marca")).alias("marca_limpa"), "registrado_em")
    return cleaned.groupBy("marca_limpa").agg(F.min("registrado_em").alias("first_seen"),
                                              F.count("*").alias("rows"))


def distinct_first_seen_brands(interesses: DataFrame) -> DataFrame:
    seen = first_seen_names(interesses)
    ranked = global_position(seen, [("first_seen", True), ("marca_limpa", True)])
    return ranked.select("marca_limpa", "first_seen", "rows", "position")


def fuzzy_best_match(interesses: DataFrame, cutoff: float = presets.BRAND_MATCH_CUTOFF,
                     seen: DataFrame | None = None) -> DataFrame:
    seen = first_seen_names(interesses) if seen is None else seen
    names = seen.select(F.col("marca_limpa").alias("name"))
    return best_matches(names, "name", cutoff).select(
        F.col("name").alias("marca_limpa"), "best_match", "ratio")


def brand_merge_depth(interesses: DataFrame, cutoff: float = presets.BRAND_MATCH_CUTOFF) -> DataFrame:
    """Best match, merge depth and canonical spelling of every distinct cleaned name.

    The name table and the link table are written once (Parquet in the checkpoint folder): every later step
    (the pointer-jumping rounds, the final join) reads them instead of
    recomputing the similarity search.
    """
    ensure_checkpoint_dir(interesses.sparkSession)
    seen = materialize(first_seen_names(interesses).select("marca_limpa", "first_seen"), "brand-names")
    best = fuzzy_best_match(interesses, cutoff, seen).select("marca_limpa", "best_match")
    target = seen.select(F.col("marca_limpa").alias("best_match"), F.col("first_seen").alias("__b_seen"))
    linked = seen.join(best, "marca_limpa", "left").join(target, "best_match", "left")
    earlier = ((F.col("__b_seen") < F.col("first_seen"))
               | ((F.col("__b_seen") == F.col("first_seen")) & (F.col("best_match") < F.col("marca_limpa"))))
    links = materialize(linked.select(
        "marca_limpa", "best_match",
        F.when(F.col("best_match").isNotNull() & earlier, F.col("best_match")).alias("parent")), "brand-links")
    depth = chain_depth(links, "marca_limpa", "parent")
    out = links.join(depth, "marca_limpa")
    remapped = F.col("best_match").isNotNull() & (F.col("depth") % 2 == 0)
    return out.select("marca_limpa", "best_match", "depth", remapped.alias("remapped"),
                      F.when(remapped, F.col("best_match")).otherwise(F.col("marca_limpa")).alias("canonical"))


def canonicalize_brands(interesses: DataFrame, cutoff: float = presets.BRAND_MATCH_CUTOFF) -> DataFrame:
    """Every interest row with its original and canonical brand name."""
    mapping = materialize(brand_merge_depth(interesses, cutoff).select(
        F.col("marca_limpa").alias("__clean"), F.col("canonical").alias("__canonical")), "brand-map")
    rows = interesses.withColumn("__clean", clean_brand(F.col("marca")))
    out = rows.join(mapping, "__clean", "left")
    return out.select("id", F.col("marca").alias("marca_original"),
                      F.col("__canonical").alias("marca"), *[c for c in interesses.columns
                                                            if c not in ("id", "marca")])


def brand_interest_counts(interesses: DataFrame, registry: DataFrame) -> DataFrame:
    rows = rekey(canonicalize_brands(interesses), registry).where(F.col("marca").isNotNull())
    return rows.groupBy("marca").agg(F.count("*").alias("interest_rows"),
                                     F.countDistinct("userid").alias("users"))


def top_brands(interesses: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent cleaned names, counted with partial aggregation before the shuffle."""
    counts = (interesses.where(F.col("marca").isNotNull())
              .groupBy(clean_brand(F.col("marca")).alias("marca_limpa"))
              .agg(F.count("*").alias("est_rows")))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("marca_limpa").asc()).limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.col("est_rows").desc(), F.col("marca_limpa")))
                      .cast("int").alias("rank"), "marca_limpa", "est_rows")
