"""Greedy parsing of a byte stream into the longest phrases that occur in a reference text."""

import numpy as np

SEPARATOR = 0xFF
_LANE_BYTES = 256
_SEPARATING, _UNKNOWN = 0, 1


class PhraseParser:
    """Greedy longest-match parser backed by the `suffix_automaton` of a reference text.

    The transition table restarts from the root whenever a match ends. Each entry is twice the
    offset of the next state's row, plus 1 if the byte starts a new phrase. A byte missing from the
    reference text forms its own phrase. `SEPARATOR`, which never occurs in UTF-8, ends a phrase
    without starting one.
    """

    def __init__(self, transitions: np.ndarray):
        source, byte, target = transitions.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 2
        self._columns = np.full(256, _UNKNOWN, np.int32)
        self._columns[SEPARATOR] = _SEPARATING
        self._columns[alphabet] = np.arange(2, width)

        table = np.zeros((target.max(initial=0) + 1, width), np.int32)
        table[source, self._columns[byte]] = target * width * 2
        table[0, _UNKNOWN:] += 1
        np.copyto(table, table[0].copy(), where=table == 0)
        self._table = table.ravel()

    def phrase_starts(self, stream: np.ndarray) -> np.ndarray:
        """Return a per-byte mask of phrase starts; gaps between 1s are the longest-match lengths.

        The stream is split into lanes that are scanned in one vectorised pass, each from the root
        state. Each lane is then rescanned from the previous lane's end state until it converges
        with the first pass. On periodic text a lane may never converge, in which case the following
        lanes are rescanned sequentially. The result is identical to a single sequential scan.
        """
        padded = np.pad(
            stream, (0, -len(stream) % _LANE_BYTES), constant_values=SEPARATOR
        )
        steps = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, np.int32)
        state = np.zeros(steps.shape[1], np.int32)
        for step, values in enumerate(steps):
            state = states[step] = self._advance(state, values)

        speculative_ends = state = states[-1, :-1].copy()
        lanes = np.arange(1, steps.shape[1])
        for step, values in enumerate(steps):
            state = self._advance(state, values[lanes])
            diverged = state != states[step, lanes]
            states[step, lanes] = state
            lanes, state = lanes[diverged], state[diverged]
            if not lanes.size:
                break

        for lane in range(
            lanes.min(initial=len(speculative_ends)), len(speculative_ends)
        ):
            if states[-1, lane] != speculative_ends[lane]:
                states[:, lane + 1] = self._walk(
                    int(states[-1, lane]), steps[:, lane + 1]
                )
        return (states.astype(np.uint8) & 1).T.ravel()[: len(stream)]

    def _walk(self, entry: int, values: np.ndarray) -> list[int]:
        table = memoryview(self._table)
        return [
            entry := table[(entry >> 1) + column]
            for column in self._columns[values].tolist()
        ]

    def _advance(self, entries: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._table.take((entries >> 1) + self._columns.take(values))


def suffix_automaton(text: bytes) -> np.ndarray:
    """Build the minimal automaton for a text's substrings (Blumer et al., 1985).

    Each returned row is a transition: (state, byte, next state). State 0 is the root.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths = [-1], [0]

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    last = 0
    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], lengths[state] + 1
        )
        suffix_links[last] = suffix_links[target] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)
