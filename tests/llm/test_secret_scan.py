"""Reference regex matching and character CNN tests for secret scanning. All keys are synthetic."""

import random
import re
from dataclasses import astuple
from string import ascii_letters, digits

import numpy as np
import pytest

from tests.llm.support import table, random_words
from wardlight.llm.char_cnn import CharCnn

HEX = "0123456789abcdef" * 2


def reference_matches(text):
    assign_re = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        re.I | re.A,
    )
    matches = [
        *(
            (match.start(), 0, "assign", match.end())
            for match in assign_re.finditer(text)
            if len(match[2]) >= 6
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def random_sentence(rng, middle):
    return " ".join([*random_words(rng, 6), middle, *random_words(rng, 6)])


def random_long_word(rng):
    return "".join(random_words(rng, 8, 2))


def random_key(rng):
    return "".join(rng.choices(ascii_letters + digits, k=32))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [param.astype(float) for param in astuple(CharCnn.random(rng))]
    windows = rng.integers(0, 256, (4, 112), np.uint8)
    labels = np.array([1.0, 0.0, 1.0, 0.0])

    def loss(index, delta):
        logits = CharCnn(
            *(param + delta if i == index else param for i, param in enumerate(weights))
        ).logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for index, gradient in enumerate(CharCnn(*weights).gradients(windows, labels)):
        step = rng.normal(0, 1e-8, gradient.shape)
        assert loss(index, step) - loss(index, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )
