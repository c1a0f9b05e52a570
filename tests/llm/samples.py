"""Small document tables for the text operators; all texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row string, node string, size int"


def prose(seed: int, words: int, letters: str = "abdeilmnorstu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None, langs: list[str | None] | None = None) -> DataFrame:
    """Documents with extra columns whose names operators might use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = ["xx"] * len(texts) if langs is None else langs
    return spark.createDataFrame([(i, t, lang, "r", "n", 1) for i, t, lang in zip(ids, texts, langs, strict=True)], SCHEMA).repartition(3)


#: Null, empty, blank, short, non-Latin and broken-looking texts, and a repeated one.
ODD = [None, "", " \n\t ", "one", "two words", "éß 日本 \U0001f600", "one", "x" * 3000, "a\x00b  \r\n c"]
