"""The divergence of sources against a plain count over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetclock.llm import divergence
from fleetclock.llm.transducer import Transducer

DOCS = "doc_id long, text string, lang string, source string, term string, n long"  # the last two clash with names used inside


def made_up() -> list[tuple]:
    """Documents of short random words from five sources, some of them odd."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["a", "b", "É", "ß", "Z"]) for _ in range(rng.randint(1, 3)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 60))), rng.choice(["x", "y", None]), rng.choice("pqrst"), "own", 1) for i in range(150)]
    odd = [(1000, None, "x", None, None, None), (1001, "9 -- !\x00", "only", "p", None, None), (1002, "", "only", "", None, None),
           (1003, "long" * 9000 + " DON'T x_y", "x", "p", None, None)]
    return [*rows, *odd, odd[3], odd[3], rows[0]]


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    used, spread, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t).encode() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    for lang, terms in spread.items():
        kept = sorted(t for t, n in terms.items() if n >= least)
        groups = {s: c for (g, s), c in used.items() if g == lang}
        share = lambda counts: {t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}
        whole, shares = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in shares.items() if other != source]
            apart = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(apart)[:top])):
                out += [(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(values, 1)]
    return out


@pytest.mark.parametrize(("held_terms", "block_cells"), [(1 << 20, 1 << 20), (40, 30), (0, 1)])
def test_divergence_against_plain_counts(spark, held_terms, block_cells):
    rows = made_up()
    found = divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(4), top_terms=12, held_terms=held_terms, block_cells=block_cells)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 3, 12))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_of_very_large_counts():
    counts = [0, 5, 10 ** 13, 3 * 10 ** 14]
    whole = sum(counts) + 4
    assert divergence.share(divergence.np.array(counts), whole).tolist() == [1 + 10 ** 9 * (c + 1) // whole for c in counts]


def test_places_of_words():
    rng = random.Random(0)
    for _ in range(100):
        words = sorted({bytes(rng.choices(b"ab\xc3", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 40))})
        asked = [*words, b"", *(bytes(rng.choices(b"ab\xc3z", k=3)) for _ in range(20))]
        assert Transducer.of(words).places(asked).tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_runs_hold_all_terms():
    text = ("Añb c1d " * 50).encode()
    assert [t for run in divergence.term_runs(text, 7) for t in run] == ["añb".encode(), b"c", b"d"] * 50
