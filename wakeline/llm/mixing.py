"""Mixing sources to target weights with exact token budgets, in built-in functions only.

Each source is read in the order of a hash of its documents, over and over if need be, until its budget is
spent. Hashes are uniform, so their leading bits cut even the largest source into even ranges; a document's
place is the sum within its sorted range plus the totals of the ranges before. Tokens are words here: runs
of anything but ASCII white space.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.documents import text_or_empty
from wakeline.operators.ordering import add_row_numbers
from wakeline.operators.skew import join_broadcast_or_salted
from wakeline.workspace import materialize, parallelism

RANGES_PER_TASK = 4


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("bigint")


def truncate_to_words(text: Column, n_words: Column) -> Column:
    """The text up to the end of its ``n_words``-th word."""
    return F.concat_ws(
        "", F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int"))
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, take the weights in turn."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    numbered = add_row_numbers(sources, [], ["unnamed", "source"], "turn", start=0)
    weight = F.lit(list(map(float, cycle)))[(F.col("turn") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """The source in a form in which null matches null."""
    return F.struct("source").alias("origin")


def _cumulative_words_before(within: Sequence[str], order: str) -> Column:
    return F.sum("size").over(Window.partitionBy(*within).orderBy(order)) - F.col(
        "size"
    )


@dataclass(frozen=True)
class SourceMixture:
    """Sources share ``volume`` times the corpus's words by ``weights``, a DataFrame of ``source`` and ``weight``.

    No source is read more than ``max_epochs`` times; what it cannot give is shared among the others by weight.
    Null is a source like any other, and a source without a positive weight gives nothing. The same ``seed``
    gives the same mix however the rows are partitioned.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw")

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Add each source's ``target`` by raising the words per unit of weight until the whole volume is shared."""
        weights = self.weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").alias("weight")
        )
        sources = materialize(sizes.join(weights, "origin", "left"))
        weight = F.greatest("weight", F.lit(0.0))
        limit = F.col("source_size") * self.max_epochs
        rate, raised = -1.0, 0.0
        while raised is not None and raised > rate:
            rate = raised
            is_full = limit <= rate * weight
            left = self.volume * F.sum("source_size") - F.sum(
                F.when(is_full, limit).otherwise(0)
            )
            raised = sources.agg(
                F.try_divide(left, F.sum(F.when(~is_full, weight)))
            ).first()[0]
        return sources.select(
            "origin",
            "source_size",
            F.least(limit.cast("double"), rate * weight).alias("target"),
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        return materialize(
            docs.select(
                "doc_id",
                _null_safe_source_key(),
                self._draw(),
                word_count(text_or_empty()).alias("size"),
            )
        )

    def _cuts(self, sized: DataFrame) -> DataFrame:
        """Each source's size, ``target`` and whole ``epochs``, and the ``cut`` of the next epoch if that takes any.

        A cut is the last ``draw`` that is reached, the ``extra`` words of each row with it, and whether those are
        taken only ``partly``. Repeated rows are summed before the sort, so any number of them is one entry.
        """
        range_bits = (RANGES_PER_TASK * parallelism(sized.sparkSession)).bit_length()
        ranged = sized.withColumn("range", F.shiftright("draw", 64 - range_bits))
        total = F.sum("size").alias("size")
        ranges = materialize(ranged.groupBy("origin", "range").agg(total))
        targets = self._targets(
            ranges.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )

        budget = F.round("target").cast("bigint")
        sources = targets.withColumn(
            "epochs",
            F.call_function("div", budget, F.greatest("source_size", F.lit(1))),
        )
        unspent = (
            budget
            - F.col("epochs") * F.col("source_size")
            - _cumulative_words_before(["origin"], "range")
        )
        budgets = ranges.join(sources, "origin").select(
            "origin", "range", unspent.alias("unspent")
        )

        draws = ranged.groupBy("origin", "range", "draw").agg(
            total, F.count("*").alias("n_tied")
        )
        summed = draws.withColumn(
            "before", _cumulative_words_before(["origin", "range"], "draw")
        )
        left = F.col("unspent") - F.col("before")
        extra = F.call_function("div", F.least("size", left), "n_tied")
        cut = F.struct(
            "draw", extra.alias("extra"), (left < F.col("size")).alias("partly")
        )
        reached = summed.join(budgets, ["origin", "range"]).where(extra > 0)
        return materialize(
            sources.join(
                reached.groupBy("origin").agg(F.max(cut).alias("cut")), "origin", "left"
            )
        )

    def plan(self, docs: DataFrame) -> DataFrame:
        """What the mix takes of every row.

        Returns ``doc_id``, ``source``, ``draw``, ``size``, ``source_size``, ``target``, the source's whole
        ``epochs``, the ``extra`` words taken in its last, cut epoch, and all words ``taken``. Per source these add
        up to the rounded target. Null and empty texts have size 0. Repeated rows share a draw and a fate: if the
        cut falls among them, they split the remaining words evenly, rounded down. No rows give no rows.
        """
        sized = self._sizes(docs)
        extra = F.expr(
            "IF(draw < cut.draw, size, IF(draw = cut.draw, least(size, cut.extra), 0))"
        )
        return join_broadcast_or_salted(
            sized, self._cuts(sized), ["origin"], None
        ).select(
            *(
                "doc_id",
                "origin.source",
                "draw",
                "size",
                "source_size",
                "target",
                "epochs",
            ),
            extra.alias("extra"),
            (F.col("epochs") * F.col("size") + extra).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each row, with all its columns, once for every epoch that reaches it.

        The document at a source's cut ends there, and its ``n_chars``, if it has one, says so. Texts without words
        come along at no cost. A row's fate follows from its own draw and its source's cut, so as long as
        the sources are few enough to broadcast, no text is shuffled.
        """
        packed = docs.select(
            F.struct("*").alias("row"), _null_safe_source_key(), self._draw()
        )
        n_epochs = F.col("epochs") + F.when(
            F.col("draw") <= F.col("cut.draw"), 1
        ).otherwise(0)
        reached = join_broadcast_or_salted(
            packed, self._cuts(self._sizes(docs)), ["origin"], None
        ).where(n_epochs > 0)
        repeated = reached.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), n_epochs))
        )
        is_cut = F.expr("epoch > epochs AND draw = cut.draw AND cut.partly")
        text = truncate_to_words(F.col("row.text"), F.col("cut.extra"))
        shortened = F.col("row").withField("text", text)
        if "n_chars" in docs.columns:
            shortened = shortened.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return repeated.select(
            F.when(is_cut, shortened).otherwise(F.col("row")).alias("row")
        ).select("row.*")
