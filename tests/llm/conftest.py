import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    """Invented words with sentence ends and line breaks."""
    out = []
    for _ in range(n_words):
        number = rng.randrange(vocabulary)
        word = "".join("bdfgklmnprstv"[(number // 13 ** k) % 13] + "aeiou"[(number + k) % 5] for k in range(3))
        out.append(word + rng.choice(["", "", "", "", ",", ".", ".\n"]))
    return " ".join(out)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts: ids count from 0, sources and languages repeat."""
    def make(texts):
        rows = [(i, t, "xy"[i % 2] * 2, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def copies():
    """Texts with exact copies, near copies of two bases, shared passages and odd rows."""
    rng = random.Random(7)
    bases = [prose(rng, 130) for _ in range(12)]
    out = list(bases)
    for base in bases[:2]:
        for _ in range(12):
            changed = base.split(" ")
            for place in rng.sample(range(len(changed)), rng.randrange(1, 4)):
                changed[place] = "changed" + str(rng.randrange(50))
            out.append(" ".join(changed))
    passage = prose(rng, 60)
    out += [prose(rng, 20) + " " + passage + " " + prose(rng, 30) for _ in range(5)]
    out += [bases[3], bases[3].upper(), None, "", " \n\t ", "one two", "One  two", "é ü x"]
    rng.shuffle(out)
    return out
