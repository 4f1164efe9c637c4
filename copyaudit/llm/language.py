"""Language identification by compression.

A language's dictionary is raw text of that language. A text is encoded with
every dictionary in turn; the dictionary that gives the fewest bytes names the
language. The gap to the runner-up is the margin: where it is narrow, the text
says too little to decide and the prediction is marked unreliable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.llm.stored import stored

UNDETERMINED = "und"

# Every dictionary ends with this marker and every block starts with it. The block then always has
# one long match, so that even a text of a few words is worth compressing and its size tells.
MARKER = b"#0123456789=ABCDEFGHIJKLMNOPQRST#" * 2
LEVEL = 6
BLOCK_BYTES = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the most frequent first, and their raw-content dictionaries."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]
    min_margin: float = 0.0
    """The margin from which on a prediction counts as reliable."""


def pieces_of(text: Column, characters: int, pieces: int = 4) -> Column:
    """At most ``characters`` characters of a text, in equal pieces from its start to its end."""
    size = characters // pieces
    starts = [F.floor((F.length(text) - size) * i / (pieces - 1)).cast("int") + 1 for i in range(pieces)]
    return F.when(F.length(text) <= characters, text).otherwise(
        F.concat_ws(" ", *[F.substring(text, start, F.lit(size)) for start in starts]))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
                    documents: int = 64, characters: int = 2000, sure: float = 0.9995) -> LanguageModel:
    """Build a dictionary per language from a bounded sample of labelled texts.

    ``documents`` texts per language, picked by a hash of column ``order``,
    give at most ``characters`` characters each, taken from all over the text;
    these two bound what the driver receives. Four times as many others, whole
    texts, set the margin: the share ``sure`` of those predicted right has a
    wider one. Rows without text or language teach nothing, and repeated texts
    count once in a dictionary.
    """
    usable = labelled.select(F.col(order).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    # A tenfold draw by hash is enough to rank, so that no language's documents all meet in one task.
    drawn = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, min(1.0, 50.0 * documents / n))]) \
        if counts else F.create_map().cast("map<string,double>")
    number = F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 30)) / (1 << 30)
    ranked = usable.select("id", "lang").where(number < drawn[F.col("lang")]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")))
    chosen = F.broadcast(ranked.where(F.col("rank") <= 5 * documents).groupBy("id", "lang").agg(F.min("rank").alias("rank")))
    known = stored(usable.join(chosen, ["id", "lang"]), "language-samples")
    texts = known.where(F.col("rank") <= documents).select("lang", pieces_of(F.col("text"), characters).alias("text")).distinct()
    sample: dict[str, list[str]] = {}
    for row in texts.collect():
        sample.setdefault(row.lang, []).append(row.text)
    languages = sorted(sample, key=lambda name: (-counts[name], name))
    model = LanguageModel(tuple(languages), tuple(
        " ".join(t.lower() for t in sorted(sample[name])).encode("utf-8", "replace") + MARKER for name in languages))
    tried = known.where(F.col("rank") > documents).select("lang", predict_language(model, F.col("text")).alias("found"))
    margin = tried.where("found.lang_pred = lang").agg(F.percentile("found.margin", F.lit(1 - sure))).first()[0]
    return replace(model, min_margin=margin or 0.0)


def _compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in model.dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
    return made


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Bytes that the whole text takes with each dictionary, block by block."""
    raw = text.lower().encode("utf-8", "replace")
    blocks = [MARKER + b" " + raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct (lang_pred, score, margin, reliable) for each text.

    ``score`` is the weight of the winner when a dictionary's weight halves
    with each bit more that it needs. ``margin`` is the gap to the runner-up
    as a share of the runner-up's size; below the model's ``min_margin``, and
    without any, the prediction is not reliable. Equal sizes go to the language with more labelled texts.
    A null text, a text without a letter and any text under an empty model are
    ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double, margin double, reliable boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)

        def one(value: str | None) -> tuple[str, float, float, bool]:
            if value is None or not compressors or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, 0.0, False
            sizes = compressed_sizes(value, compressors)
            best, *rest = sorted(sizes)
            margin = (rest[0] - best) / rest[0] if rest else 1.0
            score = 1 / sum(math.pow(2.0, -8.0 * min(size - best, 100)) for size in sizes)
            return model.languages[sizes.index(best)], score, margin, margin > 0 and margin >= model.min_margin

        for batch in batches:
            yield pd.DataFrame([one(v) for v in batch], columns=["lang_pred", "score", "margin", "reliable"])

    return predict(text)
