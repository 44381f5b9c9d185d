"""Cut-offs of the quality rules follow what is usual in a language and source."""

import random

from vitrine.llm import quality_rules


def test_groups_judge_the_same_rate_differently(spark):
    rng = random.Random(8)

    def text(symbols, letters):
        """Made-up words, with a symbol after a share of them."""
        return " ".join("".join(rng.choices("abcdefgh", k=rng.choice(letters))) + ("#" if rng.random() < symbols else "")
                        for _ in range(60))

    rows = [(i, text(0.0, [4, 5, 6]), "en", "news") for i in range(900)]
    rows += [(1000 + i, text(rng.uniform(0.2, 0.8), [4, 5, 6]), "xx", "code") for i in range(900)]
    rows += [(2000 + i, text(0.0, [11, 12, 13]), "de", "news") for i in range(900)]
    rows += [(5000, text(0.7, [4, 5, 6]), "en", "news"), (5001, text(0.7, [4, 5, 6]), "xx", "code"),
             (5002, text(0.0, [12]), "en", "news"), (5003, text(0.0, [12]), "de", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert [kept[i] for i in (5000, 5001, 5002, 5003)] == [False, True, False, True]
    assert all(k for i, k in kept.items() if i < 5000)
