"""Dates never count as phone numbers; all values are made up for the test."""

import numpy as np
import pytest

from orderlens.llm.pii import KINDS, WINDOW, tagged_spans


class TagsEverything:
    """Takes every character for a part of a phone number."""

    def decode(self, windows):
        return np.full((len(windows), WINDOW), KINDS.index("phone") + 1)


@pytest.mark.parametrize("text", ["2024-05-06", "6.5.2024", "2024/05/06 12:30", "2024-05-06T12:30:59."])
def test_dates(text):
    assert tagged_spans(TagsEverything(), [text]) == [[]]


@pytest.mark.parametrize("text", ["030 555 0199", "2024-05-0611", "555-01-9912", "12024-05-06"])
def test_other_numbers(text):
    assert tagged_spans(TagsEverything(), [text]) == [[(0, 3, len(text))]]
