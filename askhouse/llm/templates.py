"""Convert texts to templates by replacing numbers, names and units with typed placeholder slots."""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa

from askhouse.llm import arrays
from askhouse.llm.text import Characters, CharKind


class Slot(IntEnum):
    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


# Currency, percent and degree signs. Any other symbol is treated as a token separator.
_UNIT_SIGNS = "$%°¢£¥€₹"

# English words whose slot type can't be inferred from their characters or capitalisation.
_SLOT_WORDS = {
    Slot.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    Slot.UNIT: """
        mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
        centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches
        ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound
        pounds
        ml l milliliter milliliters millilitre millilitres liter liters litre litres cup cups pint
        pints gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupee rupees percent degree degrees""",
    # Pronouns count as names because they change with the name they refer to.
    Slot.NAME: "he him his himself she her hers herself",
    # Words that are often capitalised at the start of a sentence but are not names.
    Slot.NONE: """
        after all an and are as at before but by calculate can compute did do does during each
        every explain find for from given how if in is it its let of on or our so solve some
        suppose that the their then there these they this those to was we were what when where
        which while who whose why will with write you your""",
}

_GAP, _LETTERS, _DIGITS, _SIGN, _IDEOGRAPH = range(5)
_GROUP_OF_KIND = np.full(len(CharKind), _GAP, np.uint8)
_GROUP_OF_KIND[: CharKind.DIGIT] = _LETTERS
_GROUP_OF_KIND[[CharKind.DIGIT, CharKind.IDEOGRAPH]] = _DIGITS, _IDEOGRAPH


@dataclass(frozen=True)
class Templates:
    """A batch of tokenised texts, storing the hash of each lowercased token and its ``Slot``.

    A token is a run of letters, a number such as 1,250.5, a unit sign, or one ideograph. A name is
    a word that starts with an uppercase letter followed by a lowercase letter.
    """

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        templates = cls._by_spelling(texts)
        lookup_hashes, lookup_slots = _build_slot_lookup()
        positions = np.searchsorted(lookup_hashes[:-1], templates.values)
        matched_idx = np.flatnonzero(lookup_hashes.take(positions) == templates.values)
        templates.slots[matched_idx] = lookup_slots[positions[matched_idx]]
        return templates

    @classmethod
    def _by_spelling(cls, texts: pa.Array) -> Self:
        characters = Characters.of(texts)
        kinds = characters.kinds()
        groups = _GROUP_OF_KIND.take(kinds)
        symbols = np.flatnonzero(kinds == CharKind.OTHER)
        code_points = characters.points[symbols]
        groups[symbols[np.isin(code_points, list(map(ord, _UNIT_SIGNS)))]] = _SIGN
        sep_idx = symbols[(code_points == ord(".")) | (code_points == ord(","))]
        groups[
            sep_idx[(groups[sep_idx - 1] == _DIGITS) & (groups[sep_idx + 1] == _DIGITS)]
        ] = _DIGITS

        edges = 1 + np.flatnonzero((groups[1:] != groups[:-1]) | (groups[1:] >= _SIGN))
        tokens = np.flatnonzero(groups.take(edges))
        starts = edges.take(tokens)
        ends = edges.take(tokens + 1)
        is_name = (kinds.take(starts) == CharKind.UPPER) & (
            kinds.take(starts + 1) == CharKind.LOWER
        )
        slots = is_name * np.uint8(Slot.NAME)
        slots[groups.take(starts) == _DIGITS] = Slot.NUMBER
        slots[groups.take(starts) == _SIGN] = Slot.UNIT
        values = arrays.hash_spans(characters.lowered(), starts, ends)
        return cls(values, slots, np.searchsorted(starts, characters.bounds))

    def window_keys(self, width: int) -> np.ndarray:
        """Return the template hash of the ``width``-token window starting at each position.

        Dense windows are hashed by their literal values; ``dense_keys`` hashes their templates.
        """
        keys = self._template_hashes(width)
        dense_starts = np.flatnonzero(self._is_dense(width))
        keys[dense_starts] = arrays.hash_windows(self.values, width)[dense_starts]
        return keys.view(np.int64)

    def dense_keys(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and template hashes of the dense windows.

        Each hash includes the next non-slot word in the text and its offset, so that a run of slots
        doesn't match every table. An all-slot window gets a second key using the preceding word.
        """
        starts = np.flatnonzero(self._is_dense(width))
        literal_idx = np.concatenate(
            [[-1], np.flatnonzero(self.slots == 0), [len(self.slots)]]
        )
        next_literal = np.searchsorted(literal_idx, starts)
        only_slots = literal_idx[next_literal] >= starts + width
        context_idx = literal_idx[np.append(next_literal, next_literal[only_slots] - 1)]
        starts = np.append(starts, starts[only_slots])
        window_text, context_text = np.searchsorted(
            self.bounds, [starts, context_idx], "right"
        )
        in_text = (window_text == context_text) & (
            starts + width <= self.bounds[window_text]
        )
        starts = starts[in_text]
        context_idx = context_idx[in_text]
        context_hashes = arrays.mix64(
            self.values[context_idx] + (context_idx - starts).view(np.uint64)
        )
        return starts, (self._template_hashes(width)[starts] ^ context_hashes).view(
            np.int64
        )

    def fillers(
        self, starts: np.ndarray, width: int, dense: bool = False
    ) -> pa.ListArray:
        """Return the slot values of each given window, with 0 for non-slot tokens.

        Unless ``dense`` is set, dense windows are treated as having no slots, as in ``window_keys``.
        """
        token_idx = starts[:, None] + np.arange(width)
        is_slot = self.slots[token_idx] > 0
        if not dense:
            is_slot &= ~self._is_dense(width)[starts, None]
        values = np.where(is_slot, self.values.view(np.int64)[token_idx], 0)
        return arrays.to_lists(values.ravel(), np.arange(len(starts) + 1) * width)

    def _template_hashes(self, width: int) -> np.ndarray:
        canonical = np.where(
            self.slots > 0, arrays.mix64(self.slots.astype(np.uint64)), self.values
        )
        return arrays.hash_windows(canonical, width)

    def _is_dense(self, width: int) -> np.ndarray:
        """Flag windows that are mostly slots, whose template alone matches many tables or lists."""
        prefix_sums = arrays.sizes_to_bounds(
            np.append(self.slots > 0, np.zeros(width - 1, bool))
        )
        return 2 * (prefix_sums[width:] - prefix_sums[:-width]) > width


@cache
def _build_slot_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the words in ``_SLOT_WORDS`` and their slot types."""
    words = Templates._by_spelling(pa.array(_SLOT_WORDS.values()))
    order = np.argsort(words.values)
    return (
        words.values[order],
        np.array(list(_SLOT_WORDS), np.uint8)[
            arrays.parent_indices(words.bounds)[order]
        ],
    )
