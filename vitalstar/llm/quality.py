"""Quality filtering by perplexity under a language model trained on trusted text.

As in CCNet (Wenzek et al., 2020), documents are ranked by Kneser-Ney perplexity within their
language. Dropping a fixed fraction would remove as much from a clean corpus as from a noisy one, so
a document is rejected when its perplexity is well above that of trusted text in the same language,
regardless of how many others are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, exp, expr, lit, log, when

from vitalstar.llm.corpus import (
    semi_join_documents,
    broadcast_if_small,
    in_fold,
    store,
    prepare_texts,
)
from vitalstar.llm.kneser_ney import perplexities, train_kneser_ney
from vitalstar.llm.language_id import UNDETERMINED

_BINS_PER_NAT = 1000


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.99,
    margin: float = 2.0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Score each document's full text and set ``kept`` from the quantiles of its ``lang``.

    ``trusted`` lists the ``doc_id`` of high-quality documents; all that have text are used. Two of
    three folds train the model and are flagged ``trained_on``. The third is held out, as calibration
    needs unseen text: a language's ``threshold`` is ``margin`` times the ``quantile`` of its
    held-out perplexities. ``bucket`` is ``head``, ``middle`` or ``tail``, based on the terciles of
    all documents in the language. Quantiles are exact apart from being rounded up by at most 0.1%,
    so equal perplexities always get the same decision.

    A document is rejected if it exceeds the threshold, regardless of bucket, or if its text is null
    or blank. A language with no calibration documents has a null threshold, and a null language is
    treated as ``und``. Rows with a null id are dropped, duplicate ids keep the greatest text, and
    other columns are ignored. Empty input returns no rows.
    """
    language = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    texts = prepare_texts(documents, language.alias("lang"))
    trusted = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    metadata = texts.select(
        "doc_id", "lang", col("text").rlike(r"\S").alias("has_text")
    )
    metadata = metadata.join(trusted, "doc_id", "left").fillna(False, "trusted")
    is_train = col("trusted") & col("has_text") & ~in_fold(0, 3)
    metadata = store(metadata.withColumn("trained_on", is_train), "documents")

    model = train_kneser_ney(
        semi_join_documents(texts, metadata.filter("trained_on")), order, tokenizer_path
    )
    scored = perplexities(texts, model).join(metadata, "doc_id")
    perplexity_bin = ceil(log("perplexity") * _BINS_PER_NAT)
    scored = store(scored.withColumn("step", perplexity_bin), "perplexities")

    cutoffs = store(
        _compute_language_quantiles(scored.filter("has_text"), quantile), "quantiles"
    )
    bucket = expr(
        "CASE WHEN step <= head THEN 'head' WHEN step <= middle THEN 'middle' END"
    )
    classified = scored.join(
        broadcast_if_small(cutoffs, cutoffs.count()), "lang", "left"
    ).withColumns(
        {
            "bucket": coalesce(when(col("has_text"), bucket), lit("tail")),
            "threshold": margin * exp(col("trusted_step") / _BINS_PER_NAT),
        }
    )
    kept_expr = "has_text AND (perplexity > threshold) IS NOT TRUE AS kept"
    return classified.selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "bucket",
        "threshold",
        "trained_on",
        kept_expr,
    )


def _compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute per-language quantiles of binned log-perplexity.

    Tasks pre-aggregate counts by bin, so only a few thousand counters per language are merged.
    """

    def quantile_bin(fraction: float, predicate: str = "true") -> Column:
        return expr(
            f"percentile_disc({fraction}D) WITHIN GROUP (ORDER BY IF({predicate}, step, NULL))"
        )

    return scored.groupBy("lang").agg(
        quantile_bin(1 / 3).alias("head"),
        quantile_bin(2 / 3).alias("middle"),
        quantile_bin(quantile, "trusted AND NOT trained_on").alias("trusted_step"),
    )
