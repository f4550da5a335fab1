"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, node string"


def documents(spark, rows):
    """``(doc_id, text[, lang, source])`` rows as a table with the columns of documents and
    two more whose names the operators also use."""
    full = [(r[0], r[1], *(r[2:] or ("en", "web")), 0, 7, "x") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "a b c d e f g h"), (5, "a b c d e f g h"),
    (6, "Ärger über 日本 😀 " * 40, None, None), (7, "!!! 123 ???", "de", None), (8, "x" * 50_000), (9, "one two\n" * 3000),
]
