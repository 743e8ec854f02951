"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed per cell of (source, language, topic). The cells are raked to the target share
of every source, language and topic in turn until the sums agree, and each document is read as often
as its cell asks for: some never, those of rare cells several times. Everything is column arithmetic;
a hot source is one summed cell row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.common import set_aside
from meteoflow.session import work_dir

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the given ones to this power: 1 keeps the mix, 0 gives every value the same.
FLATTEN = 0.5
ROUNDS = 12
#: Cells up to this number (some 100 bytes each) are sent to every task; beyond it they are shuffled.
BROADCAST_CELLS = 200_000


def topic_of(text: str = "text") -> Column:
    """A coarse topic of a text without one: markup, list, figures or prose, by its share of characters."""
    marks = f"length(`{text}`) - length(translate(`{text}`, '|<>{{}}#*$%&', ''))"
    digits = f"length(`{text}`) - length(translate(`{text}`, '0123456789', ''))"
    lines = f"length(`{text}`) - length(replace(`{text}`, '\\n', '')) + 1"
    return F.expr(
        f"CASE WHEN length(`{text}`) IS NULL OR length(`{text}`) = 0 THEN 'empty'"
        f" WHEN 50 * ({marks}) > length(`{text}`) THEN 'markup'"
        f" WHEN 50 * ({digits}) > length(`{text}`) THEN 'figures'"
        f" WHEN 120 * ({lines}) > length(`{text}`) THEN 'list' ELSE 'prose' END"
    )


def token_count(text: str = "text") -> Column:
    """Words between white space (a null text has none)."""
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+')"), F.lit(0)).cast("long")


def raked_cells(cells: DataFrame, dims: tuple[str, ...] = DIMENSIONS, targets: dict[str, dict] | None = None,
                flatten: float = FLATTEN, rounds: int = ROUNDS, most: float | None = None) -> DataFrame:
    """``cells`` (dims, tokens) with ``weight``, its tokens after raking, and ``target_<dim>``, the shares aimed at.

    ``targets`` gives shares per value of a dimension; other dimensions aim at their own shares to the
    power ``flatten``. Null is a value like any other. Cells without tokens keep weight 0.
    With ``most``, no cell weighs over that many times its tokens, and targets may be met only in part.
    """
    work_dir(cells.sparkSession)
    total = Window.partitionBy(F.lit(0))
    out = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d in dims:
        given = (targets or {}).get(d)
        if given:
            aim = F.coalesce(*[F.when(F.col(d).eqNullSafe(k), F.lit(float(v))) for k, v in given.items()], F.lit(0.0))
            out = out.withColumn(f"target_{d}", aim)
        else:
            shares = (
                cells.groupBy(d).agg(F.sum("tokens").alias("_n"))
                .select(F.col(d).alias("_v"), F.when(F.col("_n") > 0, F.pow("_n", F.lit(flatten))).otherwise(0.0).alias("_aim"))
            )
            shares = shares.withColumn("_aim", F.col("_aim") / F.sum("_aim").over(total)).withColumnRenamed("_aim", f"target_{d}")
            out = out.join(shares, F.col(d).eqNullSafe(F.col("_v"))).drop("_v")
    out = out.withColumn("_all", F.sum("tokens").over(total)).checkpoint()
    for n in range(rounds):
        for d in dims:
            now = F.sum("weight").over(Window.partitionBy(d))
            out = out.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"target_{d}") * F.col("_all") / now).otherwise(0.0))
        if most is not None:
            out = out.withColumn("weight", F.least("weight", F.lit(most) * F.col("tokens")))
        if n % 4 == 3:
            out = out.checkpoint()
    return out.drop("_all")


def marginal_shares(raked: DataFrame, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """(dimension, value, target, reached): the share of each value in the weights of ``raked_cells``.

    They differ where no weights can meet all targets, as when a wanted topic has a single, unwanted source.
    """
    total = F.sum("_sum").over(Window.partitionBy("dimension"))
    each = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.col(f"target_{d}").alias("target")) for d in dims]))
    sums = raked.select(each.alias("_m"), "weight").select("_m.*", "weight").groupBy("dimension", "value").agg(
        F.first("target").alias("target"), F.sum("weight").alias("_sum"))
    return sums.select("dimension", "value", "target", F.when(total > 0, F.col("_sum") / total).otherwise(0.0).alias("reached"))


def mix(docs: DataFrame, targets: dict[str, dict] | None = None, flatten: float = FLATTEN, rounds: int = ROUNDS,
        most: float | None = None, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``docs`` with n_tokens, topic, weight, keep_probability, n_reads and sampled.

    ``weight`` is how often a document should be read for the targets to hold. ``n_reads`` is that
    weight, rounded up or down by a draw that is right on average, so tokens times reads keep the
    calibrated shares and their sum stays that of ``docs``. A document is sampled if it is read at all.
    Draws hash the key, so a rerun picks the same documents. A column ``topic`` is used if there is
    one. Documents without a token weigh nothing and aren't drawn.
    """
    docs, named = set_aside(docs, key, "text", *DIMENSIONS)
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", topic_of())
    docs = docs.withColumn("n_tokens", token_count())
    cells = raked_cells(docs.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), DIMENSIONS, targets, flatten, rounds, most)
    cells = cells.select(
        *[F.col(d).alias(f"_{d}") for d in DIMENSIONS],
        F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("weight"),
    )
    cells = cells.withColumn("keep_probability", F.least("weight", F.lit(1.0))).checkpoint()
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS]
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return named(
        docs.join(cells, same[0] & same[1] & same[2])
        .drop(*[f"_{d}" for d in DIMENSIONS])
        .withColumn("n_reads", F.when(F.col("n_tokens") > 0, F.floor(F.col("weight") + draw)).otherwise(0).cast("long"))
        .withColumn("sampled", F.col("n_reads") > 0)
    )
