"""Suffix arrays built by linear grouping.

Suffixes are grouped by a prefix that ends up as the longest Lyndon word they start with.  Groups are taken in
descending order: every member points to the previous suffix of a smaller group, and the suffixes pointed to are
split off above their old groups by how many members point to them.  Afterwards one ascending sweep gives every
group's members their order, following the same pointers.  Nothing is renamed or sorted recursively.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order; its last symbol must be the unique smallest."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n  # of each suffix in order
    group = [0] * n  # first place of each suffix's group
    size = [0] * (n + 1)  # of the group that starts at a place
    start, symbol = 0, None
    for at, i in enumerate(order):
        if text[i] != symbol:
            start, symbol = at, text[i]
        place[i], group[i] = at, start
        size[start] += 1
    previous = [-1] * n
    end = n
    while end:
        low = group[order[end - 1]]
        members = order[low:end]
        end = low
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        split: dict[int, list[int]] = {}
        for j in pointed:
            split.setdefault(group[j], []).append(j)
        for old, moved in split.items():
            if len(moved) > 1:
                moved.sort(key=pointed.__getitem__, reverse=True)
            rest = size[old]
            if rest == len(moved) and pointed[moved[0]] == pointed[moved[-1]]:
                continue  # the whole group moves up together
            top = old + rest
            first = 0
            while first < len(moved):
                count, last = pointed[moved[first]], first
                while last < len(moved) and pointed[moved[last]] == count:
                    top -= 1
                    j, other = moved[last], order[top]
                    at = place[j]
                    order[at], place[other] = other, at
                    order[top], place[j] = j, top
                    last += 1
                for j in moved[first:last]:
                    group[j] = top
                size[top] = last - first
                first = last
            if top > old:
                size[old] = top - old
    # The next free place of each group, by the group's first place.
    free = list(range(n))
    placed = [False] * n
    result = [n - 1] * n
    placed[n - 1] = True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = True
            j = previous[j]
    return result


def repeated_starts(pieces: list[bytes], window: int) -> list[set[int]]:
    """Per piece, the starts of its ``window``-byte strings that also start elsewhere in any of the pieces."""
    joined: list[int] = []
    begins = []
    for piece in pieces:
        begins.append(len(joined))
        joined += [b + 2 for b in piece]
        joined.append(1)
    joined.append(0)
    data = b"\0".join(pieces)
    whole = [-1] * len(joined)  # the piece of every start that has a whole window
    for k, piece in enumerate(pieces):
        for i in range(begins[k], begins[k] + len(piece) - window + 1):
            whole[i] = k
    found: list[set[int]] = [set() for _ in pieces]
    last, last_text = -1, b""
    for i in suffix_array(joined):
        if whole[i] >= 0:
            text = data[i:i + window]
            if text == last_text:
                found[whole[i]].add(i - begins[whole[i]])
                found[whole[last]].add(last - begins[whole[last]])
            last, last_text = i, text
    return found
