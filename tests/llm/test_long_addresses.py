"""Addresses of any length get pseudonyms; the addresses are made up for the test."""

import random

import pytest

from eventide.llm.pseudonyms import Pseudonyms

KEY = b"made up for the test"


@pytest.mark.parametrize("length", [1, 150, 400, 3500, 100_000])
def test_no_stretch_of_a_long_address_stays(length):
    rng = random.Random(length)
    name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
    text = f"Write to {name}@example.com or {name}@example.org."
    new, count = Pseudonyms(KEY).replace(text)
    first, second = (part.split(" ")[-1] for part in new.split("@example")[:2])
    assert count == 2 and first == second and len(first) == length
    for at in range(0, length - 50, 50):  # by chance, one letter in 26 stays
        assert sum(a == b for a, b in zip(name[at : at + 50], first[at : at + 50], strict=True)) < 15
    assert Pseudonyms(KEY, undo=True).replace(new)[0] == text
