"""SQL expression builders for processing many positions of a text in linear time."""

from collections.abc import Callable

from keymood.functions.sql_text import bind

_SCAN_BLOCK = 256


def encode_code_points(text: str) -> str:
    """Encode `text` as UTF-32. Unlike a string, this fixed-width encoding allows constant-time random access."""
    return f"encode({text}, 'UTF-32')"


def slice_code_points(encoded: str, start: str, length: str | int) -> str:
    """Slice `length` characters from the output of `encode_code_points`, beginning at zero-based `start`."""
    return f"substring({encoded}, 4 * ({start}) + 1, 4 * ({length}))"


def decode_code_point_range(encoded: str, start: str, end: str) -> str:
    """Decode the range [`start`, `end`) of the output of `encode_code_points` to a string.

    A byte order mark is prepended so that the decoder does not consume one from the text itself.
    """
    return f"decode(X'0000FEFF' || {slice_code_points(encoded, start, f'{end} - {start}')}, 'UTF-32')"


def prefix_scan(numbers: str, combine: Callable[[str, str], str]) -> str:
    """Build a prefix scan of an integer array: element i is `combine` folded over the first i values, starting from 0.

    Appending to an array copies it, so the values are processed in blocks.
    """
    block = f"""aggregate(
        slice(scanned, block * {_SCAN_BLOCK} + 1, {_SCAN_BLOCK}),
        array(element_at(element_at(blocks, -1), -1)),
        (done, number) -> array_append(done, {combine("element_at(done, -1)", "number")}))"""
    blocks = f"""aggregate(
        sequence(0, int((size(scanned) - 1) DIV {_SCAN_BLOCK})),
        array(array(0)),
        (blocks, block) -> array_append(blocks, slice({block}, 2, {_SCAN_BLOCK})))"""
    return bind("scanned", numbers, f"flatten({blocks})")
