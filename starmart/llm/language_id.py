"""Language identification with a byte convolutional network.

The network learns from a bounded sample of labelled documents on the driver;
every window of every whole text is then classified in the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_conv
from starmart.llm.corpus import batch_by_size, read_documents, whole_row

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 500  # labelled documents to learn from, about, for each language
SNIPPETS = 4  # pieces taken from each of them, spread over the text
MIN_SCORE = 0.35  # a corpus keeps documents whose language is at least this likely
_LETTER = regex.compile(r"\p{L}")


def held_out():
    """A quarter of the documents, by a hash of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], byte_conv.Network | None]:
    """The languages of ``docs.lang`` and a network that tells them apart.

    Learns from about ``per_language`` documents of each language that aren't
    held out, chosen by a hash of their id, and from ``SNIPPETS`` pieces of each.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    size = byte_conv.WINDOW
    pieces = [F.substring("text", (F.greatest(F.length("text") - size, F.lit(0)) * k / max(1, SNIPPETS - 1))
                          .cast("int") + 1, F.lit(size)) for k in range(SNIPPETS)]
    rows = labelled.where(place < share[F.col("lang")]).select("lang", F.array(*pieces).alias("pieces")).toPandas()
    languages = sorted(counts)
    number = {lang: k for k, lang in enumerate(languages)}
    windows, labels = [], []
    for k, (lang, texts) in enumerate(zip(rows["lang"], rows["pieces"])):
        for j, piece in enumerate(texts):
            data = piece.encode("utf-8", "ignore")[:size]
            if (k + j) % 4 == 0:  # short texts have to be told apart too
                data = data[:8 << (k % 4)]
            windows.append(byte_conv.windows_of(data)[0])
            labels.append(number[lang])
    if not windows:
        return [], None
    return languages, byte_conv.train(np.array(windows), np.array(labels), len(languages))


def language_of(text: str, languages: list[str], net: byte_conv.Network | None) -> Column:
    """``lang_pred`` and ``score`` of the whole text in column ``text``.

    The score is the language's probability, averaged over the text's windows
    by their length.  A text that is null or has no letter is ``und`` with score
    0, and so is every text when there was nothing to learn from.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [k for k, t in enumerate(texts) if net is not None and t and _LETTER.search(t)]
        for k in known:
            data = texts.iat[k].encode("utf-8", "ignore")
            found = byte_conv.predict(net, byte_conv.windows_of(data))
            sizes = np.full(len(found), byte_conv.WINDOW)
            sizes[-1] = len(data) - byte_conv.WINDOW * (len(found) - 1)
            mean = sizes @ found / sizes.sum()
            best = int(mean.argmax())
            lang[k], score[k] = languages[best], min(1.0, float(mean[best]))
        return pd.DataFrame({"lang_pred": lang, "score": score})

    return of(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labels of ``docs`` and predict the language of all of them."""
    return docs.select("doc_id", language_of("text", *learn(docs)).alias("p")).select(
        "doc_id", held_out().alias("held_out"), "p.lang_pred", "p.score")


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identify_languages(read_documents(spark, tables_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised with a score of at least ``MIN_SCORE``."""
    batch_by_size(spark)
    judged = docs.select(whole_row(docs).alias("doc"), language_of("text", *learn(docs)).alias("p"))
    return judged.where((F.col("p.lang_pred") != UNKNOWN) & (F.col("p.score") >= MIN_SCORE)).select("doc.*")
