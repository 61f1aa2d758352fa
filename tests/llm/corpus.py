"""Small documents for the corpus tests, made up for them."""

import random

SCHEMA = "doc_id long, text string, source string, lang string, line_doc string"
SPACE = " \t\n\x0b\x0c\r"
LOWER = {code: code + 32 for code in range(65, 91)}


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéio", k=rng.randint(2, 7))) for _ in range(words))


def documents(seed: int = 7) -> list[tuple]:
    """Copies, near copies, shared lines and passages, and odd rows.

    The odd rows: null and empty texts, white space only, a null doc_id, a row
    twice, two texts under one doc_id, repeated characters and a very long text.
    """
    rng = random.Random(seed)
    lines = [sentence(rng, 9) for _ in range(6)]
    passage = sentence(rng, 40)
    base = [sentence(rng, 60) for _ in range(4)]
    texts = []
    for at in range(40):
        own = [sentence(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 5))]
        own += rng.sample(lines, rng.randint(0, 3))
        rng.shuffle(own)
        texts.append("\n".join(own) + (" " + passage if at % 5 == 0 else ""))
    for text in base:
        words = text.split()
        texts += [text, text, text.upper() if text.isascii() else text]
        for _ in range(5):
            words[rng.randrange(len(words))] = sentence(rng, 1)
            texts.append(" ".join(words))
    texts += [None, "", " \t\n ", "x", "two words", "ab" * 400, "Heer " * 120, "#|<>\x00\x1c word", f"  {lines[0].upper()}\t\n\n"]
    texts.append(" ".join(sentence(rng, 30) for _ in range(120)) + passage)
    rows = [(at, text, f"host{at % 3}", "en", "clash") for at, text in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, None, None), (None, None, None, None, None), (7, lines[1] + "\n" + passage, None, None, None)]
    rng.shuffle(rows)
    return rows
