"""Small document tables made up for the tests, with every kind of odd row."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "digest string, keep_id string, block string, spans string, cut string, doc string, bucket string")
CLASHING = ("x",) * 7


def prose(seed, words, alphabet="aeioustrnl"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 8))) for _ in range(words))


def odd_texts():
    """Texts by doc_id: null, empty, blank, tiny, copies, near copies, shared passages, a very long one."""
    passage = prose("passage", 90)
    copy = prose("copy", 120)
    texts = [None, "", " \n\t ", "a", "Word.", "😀 ▁ é́ #$%", copy, copy, copy, copy + " end",
             prose(1, 50) + " " + passage + " " + prose(2, 40), passage + "\n" + prose(3, 30),
             prose(4, 30) + "\n" + passage[:420] + "\n", "same line\n" * 60, "ab" * 900, prose(5, 20_000),
             prose(6, 12), prose(7, 13), "ÀÉ " + prose(8, 300, "éèàçñ")]
    return dict(enumerate(texts, 100))


def documents(spark, texts, extra=()):
    rows = [(k, t, ("en", "fr", None)[(k or 0) % 3], ("s1", None)[(k or 0) % 2], len(t or ""), *CLASHING)
            for k, t in [*texts.items(), *extra]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
