"""Small made-up documents with odd rows: nulls, empty and long texts, copies, extra columns."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long, part int, row long, spans string"


def documents(spark, texts):
    """Documents numbered from 0 on; their extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2, 3, "x") for i, t in enumerate(texts)], SCHEMA)


def texts(seed=1, count=40):
    rng = random.Random(seed)
    words = [rng.choice("bdfgklmnprst") + rng.choice("aeiouéü") + rng.choice("ln") + str(k % 7) * (k % 5 == 0) for k in range(60)]
    some = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(count)]
    shared = " ".join(words[:30])
    some += [some[3], some[3], some[5] + " end", shared, "a b\n" + shared + "\tc", shared.upper(), "x x x " * 40]
    return [None, "", " \n\t ", "one", *some, "long " * 30_000, "\u0085   \x1c é"]
