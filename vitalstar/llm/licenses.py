"""The licence of every file in a tree, from its own notice or the nearest licence file above it.

Notices are matched to templates by the cosine of sparse TF-IDF vectors of words and word pairs.
Everything uses built-in functions only.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from vitalstar.llm.corpus import broadcast_if_small, store, prepare_texts
from vitalstar.llm.license_templates import load_builtin_templates

# A passage without any of these is no notice, and is not compared with the templates.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "gpl",
    "cc by",
    "cc-by",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
# A line that is blank but for comment marks, such as "#", " *", "-->" or "rem".
_BLANK_COMMENT_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+(?:(?:rem|dnl|c)[ \t\r]*)?\n"
_PASSAGE_KEYS = ("doc_id", "passage")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    threshold: float = 0.6,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """The ``license`` of each file, which has a ``doc_id``, a ``path`` and a ``text``.

    ``templates`` has ``license`` and ``text``, and defaults to common licences. A file's own
    notice comes first: its ``origin`` is ``license_file`` in a file named like LICENSE or COPYING,
    and ``header`` in any other. Else the licence is ``inherited`` from the nearest directory with
    a licence file, the best match among several. A licence file that matches no template passes on
    a null licence, since the terms further up no longer apply. ``similarity`` is the cosine of the
    match and ``evidence_id`` the file that has it. Ties go to the name that sorts first, then to
    the smaller id. With nothing to go by, the origin is ``none``.

    A null or empty text has no notice, and a file with a null path inherits and passes on nothing.
    Rows without an id are left out, rows that share one are the file with the greatest text, other
    columns are ignored, and no files give no rows. Templates with a null are ignored.
    """
    templates = (
        load_builtin_templates(files.sparkSession) if templates is None else templates
    )
    texts = prepare_texts(files, col("path").cast("string"))
    texts = texts.withColumn(
        "declares", coalesce(texts.path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    )
    notices = _find_best_matches(_extract_passages(texts, cues), templates, threshold)
    folders = F.slice(
        _path_segments(), 1, greatest(F.size(_path_segments()) - 1, lit(0))
    )
    listed = texts.select("doc_id", "path", "declares", folders.alias("directory"))
    listed = store(listed.join(notices, "doc_id", "left"), "files")

    nearest = store(_resolve_directory_licenses(listed), "directories")
    own = col("license").isNotNull() | col("declares")
    finding = when(own, _license_match_struct()).otherwise(col("inherited"))
    origin = (
        when(col("declares"), "license_file")
        .when(own, "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    found = listed.join(nearest, "directory", "left")
    found = found.select(
        "doc_id", "path", finding.alias("finding"), origin.alias("origin")
    )
    return found.select("doc_id", "path", "finding.*", "origin")


def _path_segments() -> Column:
    return array_remove(array_remove(F.split("path", "/"), ""), ".")


def _license_match_struct() -> Column:
    return struct("license", "similarity", col("doc_id").alias("evidence_id"))


def _extract_passages(texts: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Where a notice can stand: a block between blank lines, such as a header comment, a paragraph
    within a comment, a single line or sentence anywhere, or the whole of a licence file.
    """
    has_cue = reduce(operator.or_, [col("text").contains(cue.lower()) for cue in cues])
    # A generator has the text lower-cased once, and not once for each cue.
    lower = explode(array(F.lower("text"))).alias("text")
    mentions = (
        texts.select("doc_id", "declares", lower).filter(has_cue).repartition("doc_id")
    )
    parts = concat(
        array(when(col("declares"), col("text"))),
        F.split("text", r"\n[ \t\r]*\n"),
        F.split("text", _BLANK_COMMENT_LINE_PATTERN),
        F.split("text", r"\n|[.;] "),
    )
    passages = posexplode(array_distinct(parts)).alias("passage", "text")
    return mentions.select("doc_id", passages).filter(has_cue)


def _compute_term_frequencies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The damped frequency ``tf`` of each word, version number and neighbouring pair of them."""
    spelt = replace(F.lower("text"), lit("licenc"), lit("licens"))
    words = regexp_extract_all(spelt, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    split = rows.select(*keys, explode(array(words)).alias("words"))
    following = F.slice("words", 2, F.size("words")).alias("next")
    pairs = split.select(*keys, inline(arrays_zip("words", following)))
    pair = when(col("next").isNotNull(), xxhash64("words", "next"))
    terms = pairs.select(*keys, explode(array(xxhash64("words"), pair)).alias("term"))
    return terms.dropna().groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_postings(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Each template's terms with ``idf``, ``weight`` and ``norm``, and the idf of any other term.

    A term is rare by the licences that use it, so more wordings of one licence change nothing.
    """
    named = templates.select("license", "text").dropna().distinct()
    licenses = named.select("license").distinct().count()
    keys = ("license", "template")
    terms = store(
        _compute_term_frequencies(named.withColumn("template", xxhash64("text")), keys),
        "terms",
    )

    def idf(users: Column) -> Column:
        return log((licenses + 2) / (users + 1))

    rarity = terms.groupBy("term").agg(idf(count_distinct("license")).alias("idf"))
    weighted = terms.join(rarity, "term").withColumn("weight", col("tf") * col("idf"))
    norms = weighted.groupBy(*keys).agg(sqrt(F.sum(F.pow("weight", 2))).alias("norm"))
    return store(weighted.join(norms, list(keys)).drop("tf"), "templates"), idf(lit(0))


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Each file's ``license`` and ``similarity``, if a passage of it matches a template.

    A passage takes the template of the highest cosine. Of several passages, the one that matches
    the most wording wins, so a full grant outweighs an "all rights reserved" above it.
    """
    postings, unknown_idf = _build_template_postings(templates)
    size = postings.count()
    rarity = broadcast_if_small(postings.select("term", "idf").distinct(), size)
    own = (col("tf") * coalesce("idf", unknown_idf)).alias("own")
    terms = _compute_term_frequencies(passages, _PASSAGE_KEYS).join(
        rarity, "term", "left"
    )
    vectors = terms.groupBy(*_PASSAGE_KEYS).agg(
        sqrt(F.sum(F.pow(own, 2))).alias("own_norm"),
        collect_list(when(col("idf").isNotNull(), struct("term", own))).alias("known"),
    )
    # Terms of no template only lengthen a vector, which rules most long passages out at once.
    known_norm = sqrt(aggregate("known.own", lit(0.0), lambda total, w: total + w * w))
    hopeful = vectors.filter(known_norm >= (threshold - 1e-6) * col("own_norm"))
    shared = hopeful.select(*_PASSAGE_KEYS, "own_norm", inline("known"))
    cosine = F.round(expr("sum(own * weight / (own_norm * norm))"), 6).alias(
        "similarity"
    )
    matches = (
        shared.join(broadcast_if_small(postings, size), "term")
        .groupBy(*_PASSAGE_KEYS, "license", "template")
        .agg(cosine, F.round(F.max("norm"), 6).alias("norm"))
        .filter(col("similarity") >= threshold)
    )
    closest = F.min(struct(-col("similarity"), "license", "similarity", "norm")).alias(
        "best"
    )
    by_passage = matches.groupBy(*_PASSAGE_KEYS).agg(closest).select("doc_id", "best.*")
    wording = col("similarity") * col("norm")
    fullest = F.min(struct(-wording, "license", "similarity")).alias("best")
    by_file = by_passage.groupBy("doc_id").agg(fullest)
    return by_file.select("doc_id", "best.license", "best.similarity")


def _resolve_directory_licenses(listed: DataFrame) -> DataFrame:
    """For each directory, the finding of the closest licence file in it or above it.

    Ancestors are listed once per directory, however many files it has.
    """
    preference = struct(-coalesce("similarity", lit(0.0)), "license", "doc_id")
    declared = (
        listed.filter("declares")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by(_license_match_struct(), preference).alias("finding"))
    )
    depths = sequence(lit(0), F.size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    directories = listed.select("directory").dropna().distinct()
    above = directories.select(
        "directory", posexplode(ancestors).alias("depth", "ancestor")
    )
    closest = max_by("finding", "depth").alias("inherited")
    return above.join(declared, "ancestor").groupBy("directory").agg(closest)
