"""Phrases agree with a plain count over all pieces."""

from __future__ import annotations

import random
import re
from collections import Counter

from farcover.llm.collocations import mine_collocations


def plain(rows, least, best):
    counts = Counter()
    for text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    total = Counter()
    for (lang, *words), n in counts.items():
        total[lang] += n if len(words) == 1 else 0
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    dropped = {
        part
        for (lang, *words), n in frequent.items() if len(words) == 3
        for part in ((lang, *words[:2]), (lang, *words[1:])) if 100 * n >= 50 * counts[part]
    }
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in dropped:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= best:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_agrees_with_plain_count(spark):
    rng = random.Random(4)
    vocabulary = ["Der", "der", "zoé", "𝕏", "z", "a\x00b", "-", "über", *(f"w{i}" for i in range(12))]
    phrase = ["new", "York", "city"]
    rows = [(None, "de", 0), ("", "de", 1), (" ,.\n\t", None, 2), ("one", None, 3), ("a " * 40_000, "fr", 4)]
    for i in range(300):
        words = [w + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n"]) for _ in range(rng.randrange(12)) for w in rng.choice([phrase, phrase[1:], [rng.choice(vocabulary)], [rng.choice(vocabulary)]])]
        rows.append(("".join(words), rng.choice(["de", "en", None, "und"]), i))
    rows += [("de en " * 20, "en", 0), ("en de " * 30, "de", 0)]  # words that are also names of languages
    docs = spark.createDataFrame(rows + rows[5:9], "text string, lang string, rank int")
    for best, bits in ((2000, 1 << 20), (7, 64)):  # a full bitmap changes nothing
        got = mine_collocations(docs, best=best, bitmap_bits=bits).collect()
        assert sorted(tuple(r) for r in got) == plain(rows + rows[5:9], 10, best)


def test_counts_past_64_bits(spark):
    from farcover.llm.collocations import _scored

    words = spark.createDataFrame([(1, 4_000_000_000_000), (2, 3_000_000_000_001)], "w1 long, n long")
    pairs = spark.createDataFrame([(1, 2, 2_999_999_999_999)], "w1 long, w2 long, n long")
    assert _scored([words, pairs], 2).first()["cut"]["score"] == 1_000_000 * 2_999_999_999_999**2 // (4_000_000_000_000 * 3_000_000_000_001)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
