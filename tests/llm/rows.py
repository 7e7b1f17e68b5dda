"""Documents made up for the tests: random words in two languages, copies, odd rows and clashing columns."""

import random

# Columns that operators use or return themselves.
CLASHES = "key long, row long, part int, start long, size long, n long, score string, code string, target string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHES}"
LONG_LINE = "This notice is the same in every document that carries it."


def texts(seed=1, count=30, words=60):
    random_ = random.Random(seed)
    spoken = {"en": "the of and thing over water under stone light house", "de": "der und nicht über größe straße schön haus licht ein"}
    out = []
    for i in range(count):
        lang = ("en", "de")[i % 2]
        own = [f"{random_.choice(spoken[lang].split())}{random_.choice(['', 'er', 'en'])}" for _ in range(words)]
        lines = [" ".join(own[at: at + 12]) + "." for at in range(0, words, 12)]
        out.append(("\n".join(lines), lang))
    return out


def documents(spark, seed=1):
    """30 texts, some with a shared line, near and exact copies, NULL, empty, blank and long texts, a repeated row, a missing doc_id."""
    rows = [(i, text + (f"\n  {LONG_LINE} " if i % 4 == 0 else ""), lang) for i, (text, lang) in enumerate(texts(seed))]
    base = " ".join(f"word{i}" for i in range(80))
    rows += [(100, base, "en"), (101, base, "en"), (102, base.replace("word40 ", "other "), "en"), (103, base + " more words at the end", "en")]
    rows += [(200, None, "en"), (201, "", None), (202, " \n\t ", "de"), (203, "Hi", "en"), (204, "ß 1 2", None), (205, "!!! 42", "en")]
    rows += [(300, "long " * 5000 + "\n" * 50, "en"), (301, "same row twice here", "de"), (301, "same row twice here", "de"), (None, base, "en")]
    clash = (1, 2, 3, 4, 5, 6, "a", "b", "c")
    return spark.createDataFrame([(i, t, lang, (None, "b", "a")[n % 3], 7, *clash) for n, (i, t, lang) in enumerate(rows)], SCHEMA)
