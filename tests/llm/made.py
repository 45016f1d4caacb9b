"""Documents made up for the tests, with copies, near copies, shared passages and odd rows."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, stock=400):
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


def documents(seed=5):
    """(doc_id, text, source): all texts are invented."""
    rng = random.Random(seed)
    shared = sentence(rng, 70)
    texts = [None, "", "   \n\t ", "one", "one two three"]
    for _ in range(6):
        base = sentence(rng, 140)
        texts += [base, base]
        for edits in (1, 2, 4, 9):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [f"{sentence(rng, 30)}\n{shared}\n{sentence(rng, 25)}" for _ in range(8)]
    texts += ["again " * 120, sentence(rng, 3000)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string"


def shingles(text, n):
    words = WORD.findall(text or "")
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
