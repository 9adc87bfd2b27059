"""Finding benchmark passages in a corpus with a prefix-filtered set join, in built-in functions.

A window of an item is the set of its shingles, each at its place. A stretch of a document contains
the window if it has enough of them at the same places. It must then hold one of the window's few
rarest shingles (Chaudhuri, Ganti and Kaushik, 2006), so only those are joined. Bounds on length
and position thin out the candidates, and the rest are verified on the words themselves.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from vitalstar.llm.corpus import (
    semi_join_documents,
    broadcast_if_small,
    store,
    prepare_texts,
)

_SEPARATORS = "".join(chr(point) for point in range(0x80) if not chr(point).isalnum())
# A Bloom filter of this many 64-bit cells. Each shingle sets three bits of one cell.
_SIEVE_CELLS = 2_000_000
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in (40, 46, 52)
)


def extract_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and all other than ASCII, with A to Z lower-cased."""
    spaced = string.ascii_lowercase + " " * len(_SEPARATORS)
    plain = translate(text, string.ascii_uppercase + _SEPARATORS, spaced)
    return array_remove(F.split(plain, " "), "")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int | None = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """For each document, ``n_words``, the places of its ``hit_words`` and the ``item_ids`` found.

    ``benchmark`` has ``item_id`` and ``text``. A window is any ``window`` consecutive words of an
    item, or the whole item if that is shorter or ``window`` is None. It occurs in a stretch of as
    many words that holds the share ``containment`` of its shingles of ``shingle`` words. So 1 asks
    for the very words, and less lets some be replaced. All words of such a stretch are hit. Both
    lists are sorted, the ids as strings.

    A null text has no words, and an item without words has no window. Rows that share an
    ``item_id`` are one item; an item without one hits words but is not listed. Documents without
    an id are left out, rows that share one are the document with the greatest text, other columns
    are ignored, no documents give no rows, and an empty benchmark hits nothing.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    texts = prepare_texts(documents)
    windows = store(_build_windows(benchmark, window, shingle, containment), "windows")
    shingles = store(_explode_window_shingles(windows), "shingles")
    size, widths = shingles.agg(count("*"), collect_set("width")).first()

    scanned = store(_scan(texts, shingles, sorted(widths) or [shingle]), "occurrences")
    occurrences = scanned.filter("wanted")
    prefixes = broadcast_if_small(_select_prefix_shingles(shingles, occurrences), size)
    candidates = store(_find_candidates(occurrences, prefixes), "candidates")
    matches = _verify_candidates(
        semi_join_documents(texts, candidates).join(candidates, "doc_id"), windows
    )

    stretches = collect_set(struct("start", expr("start + length - 1").alias("end")))
    places = flatten(transform(stretches, lambda hit: sequence(hit.start, hit.end)))
    hits = matches.groupBy("doc_id").agg(
        sort_array(array_distinct(places)).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    lengths = scanned.filter("place = 0").select("doc_id", "n_words").distinct()
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        col("n_words").cast("bigint"),
        *[coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")],
    )


def _build_windows(
    benchmark: DataFrame, window: int | None, shingle: int, share: float
) -> DataFrame:
    """Each item's windows, with how many ``shingles`` they have and how many are ``required``."""
    text = col("text").cast("string")
    items = benchmark.select(
        col("item_id").cast("string"), extract_words(text).alias("words")
    )
    length = least(F.size("words"), lit(window).cast("int"))
    firsts = sequence(lit(1), F.size("words") - length + 1)
    cut = transform(firsts, lambda first: F.slice("words", first, length))
    windows = items.select("item_id", explode(cut).alias("words")).filter(
        "size(words) > 0"
    )
    width = least(F.size("words"), lit(shingle))
    shingles = F.size("words") - width + 1
    return windows.distinct().withColumns(
        {
            "window": xxhash64("words"),
            "length": F.size("words"),
            "width": width,
            "shingles": shingles,
            "required": greatest(ceil(shingles * share - 1e-9), lit(1)),
        }
    )


def _shingle_offsets() -> Column:
    return sequence(lit(0), col("shingles") - 1)


def _shingle_at(words: str, offset: Column) -> Column:
    return F.slice(words, offset + 1, col("width"))


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    hashes = transform(
        _shingle_offsets(), lambda offset: xxhash64(_shingle_at("words", offset))
    )
    distinct = windows.drop("item_id").distinct()
    return distinct.select("*", posexplode(hashes).alias("offset", "shingle")).drop(
        "words"
    )


def _scan(texts: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """The texts' shingles that may be ``wanted``, and each text's place 0 in any case.

    This is the only pass over all words, and it shuffles nothing. The benchmark comes to the texts
    as a Bloom filter of bounded size, which lets a few others through and loses none.
    """
    words = texts.select("doc_id", extract_words(col("text")).alias("words"))
    shifted = [
        F.slice("words", skip + 1, F.size("words")) for skip in range(max(widths))
    ]
    runs = posexplode_outer(arrays_zip(*shifted)).alias("place", "run")
    placed = words.withColumn("n_words", F.size("words")).select(
        "doc_id", "n_words", runs
    )
    # The hash of an array is that of its elements in turn.
    hashes = [xxhash64(*[col("run")[str(i)] for i in range(width)]) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    shingled = placed.fillna(0, "place").withColumn("shingle", shingle).drop("run")
    cell = pmod("shingle", lit(_SIEVE_CELLS)).alias("cell")
    bits = expr(_BLOOM_MASK_SQL)
    sieve = shingles.groupBy(cell).agg(bit_or(bits).alias("set_bits"))
    sifted = shingled.select("*", cell).join(broadcast(sieve), "cell", "left")
    marked = sifted.withColumn("wanted", bits.bitwiseAND(col("set_bits")) == bits)
    return marked.filter("wanted OR place = 0").drop("cell", "set_bits")


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Each window's rarest shingles in the corpus: one more than a match may lack."""
    counted = shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = counted.withColumn("rarity", row_number().over(rarest_first))
    necessary = ranked.filter("rarity <= shingles - required + 1 AND count > 0")
    return necessary.select("shingle", "window", "offset", "length")


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each document, the stretches that a prefix shingle aligns with a window."""
    joined = occurrences.join(prefixes, "shingle").filter("length <= n_words")
    aligned = joined.withColumn("start", col("place") - col("offset"))
    inside = aligned.filter("start BETWEEN 0 AND n_words - length")
    stretches = collect_set(struct("window", "start", "length"))
    return inside.groupBy("doc_id").agg(stretches.alias("stretches"))


def _verify_candidates(suspects: DataFrame, windows: DataFrame) -> DataFrame:
    """The stretches whose words hold enough of their window's shingles."""

    def cut_out(stretch: Column) -> Column:
        found = F.slice("all_words", stretch.start + 1, stretch.length).alias("found")
        return struct(
            stretch.window.alias("window"), stretch.start.alias("start"), found
        )

    # A generator has the text split once, and not once for each stretch.
    words = explode(array(extract_words(col("text")))).alias("all_words")
    split = suspects.select("doc_id", "stretches", words)
    stretches = split.select("doc_id", inline(transform("stretches", cut_out)))
    held = F.filter(
        _shingle_offsets(),
        lambda at: _shingle_at("found", at) == _shingle_at("words", at),
    )
    return stretches.join(windows, "window").filter(F.size(held) >= col("required"))
