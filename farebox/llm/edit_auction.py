"""The cheapest edits that give a conversation a legal order of roles, found by auction.

A legal conversation is empty, or an optional system message and then user and
assistant in turns, ending with the assistant.  Each message is kept, given another
role or deleted, and messages can be inserted.  These edits are the arcs of a lattice:
its nodes are the messages done so far and the role written last, its costs are whole
numbers.

An auction finds the shortest path.  Every node has a price, at first 0.  A path grows
from the start along the arc with the lowest cost plus price, as long as that sum does
not exceed the price of the path's last node; otherwise the price rises to the sum and
the path shrinks by that node.  When the path reaches the end, an arc whose cost
equals the difference of its nodes' prices is tight, and the shortest paths are the
tight ones that lead to the end.  Following them by the smallest letter gives one
answer where several edits cost the same.  Many lattices are solved side by side.
"""

from __future__ import annotations

import numpy as np

#: Roles as they begin, and what is wrong with a message; a message's code is role + 4 * fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, UNFIT = range(3)

DELETE, INSERT, RENAME, PATCH = 4, 3, 3, 3
LETTERS = np.frombuffer(b" DIKR", np.uint8)
_END, _D, _I, _K, _R = range(5)

#: Nodes by the role written last: none, system, user, assistant.
_KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
_FOLLOWING = np.array([2, 2, 3, 2])
#: Ways through a part of a conversation; the last one, FINISH, ends the conversation.
FINISH = 4
_THROUGH = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]

#: Messages of one lattice, and lattices solved side by side.
PART = 12
TOGETHER = 4096
_NEVER = 1 << 20


def _lattices(codes: np.ndarray, n: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and target of the five arcs of every node; the last node is the end."""
    count, longest = codes.shape
    level = np.arange(longest + 1)[None, :, None]
    last = np.arange(4)[None, None, :]
    code = np.pad(codes, ((0, 0), (0, 1)))[:, :, None]
    role, fault = code % 4, code // 4
    open_, at_end = level < n[:, None, None], level == n[:, None, None]
    finish = (goal == FINISH)[:, None, None]
    cost = np.full((count, longest + 1, 4, 5), _NEVER, np.int32)
    target = np.full((count, longest + 1, 4, 5), 4 * (longest + 1), np.int32)

    def arc(letter, where, price, to):
        where = np.broadcast_to(where, cost.shape[:3])
        cost[..., letter] = np.where(where, price, _NEVER)
        target[..., letter] = np.where(where, to, 4 * (longest + 1))

    kept = _KEPT[last, role]
    patch = PATCH * (fault == TRUNCATED)
    arc(_END, at_end & np.where(finish, (last == 0) | (last == 3), last == goal[:, None, None]), 0, 4 * (longest + 1))
    arc(_D, open_, DELETE, 4 * (level + 1) + last)
    # Insertions after a part's last message belong to the next part.
    arc(_I, open_ | (at_end & finish), INSERT, 4 * level + _FOLLOWING[last])
    arc(_K, open_ & (fault != UNFIT) & (kept >= 0), patch, 4 * (level + 1) + kept)
    arc(_R, open_ & (fault != UNFIT), RENAME + patch, 4 * (level + 1) + _FOLLOWING[last])
    return cost.reshape(count, -1, 5), target.reshape(count, -1, 5)


def _auction(cost: np.ndarray, target: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Prices of all nodes once every path has reached its end."""
    count, nodes, _ = cost.shape
    price = np.zeros((count, nodes + 1), np.int32)
    path = np.zeros((count, nodes + 1), np.int32)
    path[:, 0] = start
    depth = np.zeros(count, np.int64)
    active = np.arange(count)
    while len(active):
        node = path[active, depth[active]]
        to = target[active, node]
        sums = cost[active, node] + price[active[:, None], to]
        arc = sums.argmin(axis=1)
        lowest = sums[np.arange(len(active)), arc]
        dear = lowest > price[active, node]
        back = active[dear]
        price[back, node[dear]] = lowest[dear]
        depth[back] -= depth[back] > 0
        on, following = active[~dear], to[np.flatnonzero(~dear), arc[~dear]]
        depth[on] += 1
        path[on, depth[on]] = following
        active = np.concatenate([back, on[following < nodes]])
    return price


def _trace(cost: np.ndarray, target: np.ndarray, price: np.ndarray, start: np.ndarray) -> list[str]:
    """The first string of letters in alphabetical order along tight arcs that lead to the end."""
    count, nodes, _ = cost.shape
    rows = np.arange(count)
    tight = (cost < _NEVER) & (cost + price[rows[:, None, None], target] == price[:, :nodes, None])
    leads = np.zeros((count, nodes + 1), bool)
    leads[:, nodes] = True
    for low in range(nodes - 4, -1, -4):
        level = slice(low, low + 4)
        for _ in range(3):  # two insertions can follow each other between messages
            leads[:, level] |= (tight[:, level] & leads[rows[:, None, None], target[:, level]]).any(axis=2)
    letters, node = [], start.copy()
    while (node < nodes).any():
        at = np.minimum(node, nodes - 1)
        arc = (tight[rows, at] & leads[rows[:, None], target[rows, at]]).argmax(axis=1)
        arc[node == nodes] = _END
        node = np.where(node < nodes, target[rows, at, arc], node)
        letters.append(LETTERS[arc])
    table = np.stack(letters, axis=1)
    return [bytes(row).decode().rstrip() for row in table]


def _solve(problems: list[tuple[bytes, int, int]]) -> dict[tuple[bytes, int, int], tuple[int, str]]:
    """Cost and letters of each distinct (codes, first node, goal)."""
    solved = {}
    problems = sorted(set(problems), key=lambda p: len(p[0]))
    for low in range(0, len(problems), TOGETHER):
        part = problems[low:low + TOGETHER]
        n = np.array([len(codes) for codes, _, _ in part])
        codes = np.zeros((len(part), n.max()), np.int64)
        codes[np.arange(n.max()) < n[:, None]] = np.frombuffer(b"".join(c for c, _, _ in part), np.uint8)
        start, goal = np.array([p[1:] for p in part]).T
        cost, target = _lattices(codes, n, goal)
        price = _auction(cost, target, start)
        solved |= zip(part, zip(price[np.arange(len(part)), start].tolist(), _trace(cost, target, price, start)))
    return solved


def _ways(part: bytes, is_last: bool) -> list[tuple[bytes, int, int]]:
    if is_last:
        return [(part, first, FINISH) for first in range(4)]
    has_system = SYSTEM in part or SYSTEM + 4 * TRUNCATED in part
    return [(part, first, goal) for first, goal in _THROUGH if (first, goal) != (0, 1) or has_system]


def cheapest_edits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """The cost and the letters (D, I, K, R in order) of the cheapest edits of each conversation.

    A conversation is a string of message codes.  Long ones are cut into parts of
    ``PART`` messages; every way through each part is solved on its own, and the
    cheapest chain of them is taken.  Parts end with a message, so the first letters
    in which two chains differ lie in the same part, and the smaller one wins there.
    """
    parts = [[c[low:low + PART] for low in range(0, len(c), PART)] or [b""] for c in conversations]
    problems = []
    for own in parts:
        if len(own) == 1:
            problems.append((own[0], 0, FINISH))
        else:
            for k, part in enumerate(own):
                problems += _ways(part, k == len(own) - 1)
    solved = _solve(problems)
    results = []
    for own in parts:
        if len(own) == 1:
            results.append(solved[own[0], 0, FINISH])
            continue
        # Costs from each role at each part's start to the conversation's end.
        onward = [[0] * (FINISH + 1)]
        for k in range(len(own) - 1, -1, -1):
            best = [_NEVER * len(own)] * (FINISH + 1)
            for way in _ways(own[k], k == len(own) - 1):
                best[way[1]] = min(best[way[1]], solved[way][0] + onward[-1][way[2]])
            onward.append(best)
        onward.reverse()
        at, letters = 0, []
        for k, part in enumerate(own):
            text, at = min((solved[way][1], way[2]) for way in _ways(part, k == len(own) - 1)
                           if way[1] == at and solved[way][0] + onward[k + 1][way[2]] == onward[k][at])
            letters.append(text)
        results.append((onward[0][0], "".join(letters)))
    return results
