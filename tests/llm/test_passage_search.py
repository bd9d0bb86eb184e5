"""Benchmark passages in text: every occurrence within the budget of edits, against a plain alignment."""

from __future__ import annotations

import random

from arflow.llm.decontamination import passage_indexes, passages_in


def ends_within(passage: str, text: str, budget: int) -> dict[int, int]:
    """Fewest edits of an occurrence for each end where they stay within the budget."""
    column, out = list(range(len(passage) + 1)), {}
    for j, sign in enumerate(text, 1):
        new = [0]
        for i, own in enumerate(passage, 1):
            new.append(min(column[i - 1] + (own != sign), column[i] + 1, new[-1] + 1))
        column = new
        if column[-1] <= budget:
            out[j] = column[-1]
    return out


def changed(rng: random.Random, text: str, edits: int) -> str:
    signs = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(signs) - 1)
        signs[at:at + 1] = rng.choice([[], ["x"], [signs[at], "y"]])
    return "".join(signs)


def test_every_occurrence_within_the_budget_is_found():
    rng = random.Random(4)
    for trial in range(250):
        size, rate = rng.choice([1, 3, 7, 9, 10, 13, 19, 20, 31, 47, 90]), rng.choice([0.1, 0.1, 0.25])
        passage = "".join(rng.choice("abcdefgh") for _ in range(size))
        budget = min(int(size * rate), size - 1)
        text = "".join(changed(rng, passage, rng.randint(0, budget)) if size > 9 and rng.random() < 0.5 else
                       passage if rng.random() < 0.3 else "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(40)))
                       for _ in range(8))
        indexes = passage_indexes([(7, passage)], rate)
        got, want = passages_in(text, indexes), ends_within(passage, text, budget)
        assert all(want[end] == edits for _, _, end, edits in got)
        assert all(a[2] <= b[1] for a, b in zip(got, got[1:]))
        for _, start, end, edits in got:
            assert ends_within(passage, text[start:end], budget)[end - start] == edits
        for end, edits in want.items():
            # Found itself, or overlapping one that needs no more edits.
            assert any(s < end and e > end - size - budget and c <= edits for _, s, e, c in got), (passage, text, end)


def test_adjacent_copies_are_all_found():
    passage = "thirteen char"
    text = passage * 5
    assert passages_in(text, passage_indexes([(1, passage)], 0.1)) == [(1, 13 * k, 13 * k + 13, 0) for k in range(5)]
    many = passages_in("ab" * 50_000, passage_indexes([(1, "ab" * 10)], 0.1))
    assert len(many) == 5000 and {m[3] for m in many} == {0}
