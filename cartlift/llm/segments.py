"""Signatures under which sets of similar content meet.

Two sets whose Jaccard similarity is at least 3/4 differ in at most (|x| + |y|) / 7 elements.
Elements are hashed into more segments than that, so some segment holds the same elements in
both sets: its content is a signature.  The number of segments depends on a set's size band;
as linked sets are in the same or in adjacent bands, a set has signatures for its own band and
for the next.

A segment can also be signed with its content and with that content less each single element.
It then matches across one difference and so counts twice, for more signatures.  ``allocation``
chooses between the two kinds by cost.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from cartlift.llm.shingles import mix

#: Segments are this much more than the differences to be met, for segments that hold nothing
#: or only what many sets share.
SLACK = 1.35

_SEGMENT, _BAND = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
_LOW = np.uint64(0xFFFFFFFF)


@cache
def band_starts() -> np.ndarray:
    """Least size of every band: sets of band j link with none beyond band j + 1."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(4 * starts[-1] // 3 + 1)
    return np.array(starts)


def allocation(size: int, differences: int) -> tuple[int, int]:
    """Numbers of plain segments and of segments with one-deletion signatures, for sets of up to
    ``size`` elements and ``differences``.

    Cost is the number of signatures, raised for those that rest on few elements, as they bring
    more false candidates.
    """
    if not differences:
        return 1, 0
    best = (np.inf, 0, 0)
    for deleting in {*range(min(differences, 8) + 1), (differences + 2) // 2}:
        plain = max(0, int(np.ceil((differences + 1) * SLACK)) - 2 * deleting)
        if deleting and plain + 2 * deleting > differences + 1 and size <= 4 * deleting:
            continue
        held = size / (plain + deleting)
        cost = plain * (1 + 4 * np.exp(-held)) + deleting * (held + 1) * (1 + 4 * np.exp(1 - held))
        best = min(best, (cost, plain, deleting))
    return best[1], best[2]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    ends = band_starts()[1:] - 1
    return np.array([allocation(int(n), int(2 * n // 7)) for n in ends]).T


def weights(bands: np.ndarray) -> np.ndarray:
    """Differences that one shared signature of a band may stand for."""
    return np.where(_tables()[1][bands] > 0, 2, 1)


def signatures(sets: list[np.ndarray], later: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of non-empty sets for their own band (``later`` 0) or the next one (1).

    Returns the bands; each set's ``spare``: how many differences its signatures meet beyond
    those a linked set can have; and the signatures with the numbers of their sets.  A set
    without spare has its band's common signature as well.
    """
    sizes = np.array([len(s) for s in sets])
    starts = band_starts()
    bands = np.searchsorted(starts, sizes, "right") - 1 + later
    plain, deleting = (t[bands] for t in _tables())
    cells = plain + deleting
    base = np.cumsum(cells) - cells
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    segment = ((elements >> np.uint64(32)) * cells[owner].astype(np.uint64)) >> np.uint64(32)
    cell = base[owner] + segment.astype(np.int64)
    n = int(cells.sum())
    held = np.bincount(cell, minlength=n)
    # Sums modulo 2^64, from two halves that stay exact as floats.
    content = np.bincount(cell, elements & _LOW, n).astype(np.uint64)
    content += np.bincount(cell, elements >> np.uint64(32), n).astype(np.uint64) << np.uint64(32)
    cell_owner = np.repeat(np.arange(len(sets)), cells)
    number = np.arange(n) - base[cell_owner]
    salt = number.astype(np.uint64) * _SEGMENT + bands[cell_owner].astype(np.uint64) * _BAND
    deletes = number >= plain[cell_owner]

    used = held > 0
    out, owners = [mix(content[used] + salt[used])], [cell_owner[used]]
    less = deletes[cell] & (held[cell] > 1)
    if less.any():
        out.append(mix(content[cell[less]] - elements[less] + salt[cell[less]]))
        owners.append(owner[less])
    met = np.bincount(cell_owner, np.where(deletes, np.minimum(held, 2), used), len(sets)).astype(np.int64)
    spare = met - (sizes + np.minimum(starts[bands + 1] - 1, 4 * sizes // 3)) // 7
    short = np.flatnonzero(spare <= 0)
    out.append(mix(bands[short].astype(np.uint64) * _BAND, 1))
    owners.append(short)
    return bands, spare, np.concatenate(out), np.concatenate(owners)
