"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re

SYLLABLES = {
    "kiri": "ki ri ta mo nu ke sa".split(),
    "blom": "blo str ång ver dö gud ish".split(),
    "дора": "до ра ми жу не ва".split(),
}


def generate_text(seed, n_words: int, language: str = "kiri") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def create_documents_df(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text`` from strings or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
