import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from sightline.llm import collocations
from sightline.llm.automata import CountAutomaton, summed, united


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, minimum, limit, longest=4):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total["und" if lang is None else lang] += len(found)
            for n in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= minimum}
        scored = []
        for p, a in often.items():
            inside = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def found(docs, **options):
    return sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "a-b", "ab", "zoë", "new\tyork", " x", "q\x1cr"]
    ends = ["", "", "", ".", ",", "\n", "\x0b", "  ", "!?"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None, "und", ""]), text(rng.randint(0, 60))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("en", "new york city " * 900), ("xx", "one"), ("yy", " . ")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, range int, total int")
    want = brute_force(rows, 30, 2000)
    assert len({r[0] for r in want}) >= 3 and max(len(r[2].split(" ")) for r in want) == 4
    assert found(docs) == want
    # The same with many small blocks and ranges, and a short list.
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(collocations, "RANGE_WORDS", 300)
    assert found(docs, limit=7) == brute_force(rows, 30, 7)


def test_empty_tables_and_odd_rows(spark, odd_docs):
    assert found(odd_docs.limit(0)) == []
    want = brute_force([(r.lang, r.text) for r in odd_docs.collect()], 2, 50)
    assert found(odd_docs, minimum=2, limit=50) == want


def test_automata_spell_what_they_were_built_from():
    rng = random.Random(1)
    names = [f"w{i:02}".encode() for i in range(30)]
    parts, want = [], Counter()
    for _ in range(5):
        phrases = Counter(tuple(rng.choices(names, k=3)) for _ in range(400))
        want.update(phrases)
        index = {n: i for i, n in enumerate(names)}
        columns = [np.array([index[p[k]] for p in phrases]) for k in range(3)]
        parts.append(CountAutomaton.build(pa.array(names), *summed(columns, np.array(list(phrases.values())))))
    words, columns, counts = united(parts)
    whole = CountAutomaton.build(words, columns, counts)
    spelled = whole.words.to_pylist()
    columns, counts = whole.phrases()
    got = {tuple(spelled[i] for i in p): c for *p, c in zip(*columns, counts.tolist(), strict=True)}
    assert got == want and list(got) == sorted(got)
    assert len(whole.ways[2]) < len({p[:2] for p in want})  # equal endings are shared
    asked = [*want, (b"w00", b"no", b"w01")]
    assert whole.look_up([pa.array([p[k] for p in asked]) for k in range(3)]).tolist() == [*want.values(), 0]
