"""A small gated recurrent network that predicts words, in numpy.

Many texts run side by side, each in a lane that goes on with the next text
when one ends.  The state is carried from window to window, so a text is read
as a whole, however long it is.

The output softmax has two factors: the class of the next word, and the word
within its class.  The last class stands for all words that have no place in
the network.  Before training, it predicts exactly the words' frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from heapq import heapreplace

import numpy as np

UNITS = 32
CLASSES = 64
WORDS_PER_CLASS = 64
#: Words with a place in the network; number PLACES is any other word, number 0 the end of a text.
PLACES = CLASSES * WORDS_PER_CLASS

#: Steps of a window: of truncated backpropagation in training, of the softmax in scoring.
TRAINING_STEPS, SCORING_STEPS = 16, 32
TRAINING_LANES, SCORING_LANES = 64, 512
RATE = 0.1
#: Weights changed at once, few enough for the processor's cache.
PART = 1 << 15
#: Rows of a class up to which it is multiplied together with others.
ROOM = 8

#: Outside these limits, scores of classes and words count as the limit, which keeps their powers finite.
HIGHEST = np.float32(80)
HALF = np.array(0.5, np.float32)


@dataclass
class Weights:
    """Each bias is the last row below the weights it belongs to."""

    word: np.ndarray          # each word's part of the three gates
    state: np.ndarray         # the state's part of them
    group: np.ndarray         # from the state to the classes
    member: np.ndarray        # for each class, from the state to its words

    @staticmethod
    def start(counts: np.ndarray, seed: int = 1) -> Weights:
        """Weights that predict ``counts``, one for each place and the last for other words."""
        draw = np.random.default_rng(seed)
        groups = np.append(counts[:PLACES].reshape(CLASSES, -1).sum(1), counts[PLACES])
        group, member = np.zeros((UNITS + 1, CLASSES + 1)), np.zeros((CLASSES, UNITS + 1, WORDS_PER_CLASS))
        group[-1] = np.log(np.maximum(groups, 1e-9))
        member[:, -1] = np.log(np.maximum(counts[:PLACES], 1e-9)).reshape(CLASSES, WORDS_PER_CLASS)
        values = (draw.normal(0, 0.1, (PLACES + 1, 3 * UNITS)), draw.normal(0, UNITS ** -0.5, (UNITS, 3 * UNITS)), group, member)
        return Weights(*[v.astype(np.float32) for v in values])

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name).reshape(-1) for f in fields(self)])

    def replaced(self, flat: np.ndarray) -> Weights:
        """Weights of the same shapes with these values."""
        shapes = [getattr(self, f.name).shape for f in fields(self)]
        parts = np.split(flat.astype(np.float32), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        return Weights(*[p.reshape(s) for p, s in zip(parts, shapes)])


def _by_gate(rows: np.ndarray) -> np.ndarray:
    """Parts of the three gates, one gate after another; halved for the two whose logistic function is taken."""
    out = np.ascontiguousarray(rows.reshape(*rows.shape[:-1], 3, UNITS).swapaxes(-3, -2))
    out[..., :2, :, :] *= HALF
    return out


def _step(gates: np.ndarray, state: np.ndarray, of_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step of all lanes: the new state, and the state's part of the third gate.

    ``gates`` has the words' part of them and becomes: how much of the old state
    is kept, how much of it is used, and what is new."""
    inner = state @ of_state
    logistic, new = gates[:2], gates[2]
    logistic += inner[:2]
    # The logistic function of x is half of tanh(x / 2) and 1.
    np.tanh(logistic, out=logistic)
    logistic *= HALF
    logistic += HALF
    new += logistic[1] * inner[2]
    np.tanh(new, out=new)
    after = state - new
    after *= logistic[0]
    after += new
    return after, inner[2]


def _powers(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The scores' powers, in place, and the sum of each row."""
    if len(scores) and (scores.max() > HIGHEST or scores.min() < -HIGHEST):
        np.clip(scores, -HIGHEST, HIGHEST, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], np.float32)


class _ByClass:
    """Products with the weights of each target's class, for the targets that have places.

    ``at`` has these targets' positions, class by class, which is the order of all rows here.
    """

    def __init__(self, targets: np.ndarray):
        classes = (targets // WORDS_PER_CLASS).astype(np.uint8)
        sizes = np.bincount(classes, minlength=CLASSES + 1)[:CLASSES]
        ends = np.cumsum(sizes)
        begin = ends - sizes
        self.at = np.argsort(classes, kind="stable")[: ends[-1]]
        # Classes with few rows get room for ROOM each and are multiplied in one go.
        few = sizes <= ROOM
        self.large = [(c, slice(begin[c], ends[c])) for c in np.flatnonzero(~few).tolist()]
        self.rows = np.flatnonzero(np.repeat(few, sizes))
        self.room = self.rows + np.repeat((np.arange(CLASSES) * ROOM - begin)[few], sizes[few])

    def _spread(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros((CLASSES * ROOM, values.shape[1]), np.float32)
        out[self.room] = values.take(self.rows, axis=0)
        return out.reshape(CLASSES, ROOM, -1)

    def times(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each row times the weights of its class."""
        out = np.empty((len(values), weights.shape[2]), np.float32)
        if len(self.rows):
            out[self.rows] = (self._spread(values) @ weights).reshape(-1, weights.shape[2]).take(self.room, axis=0)
        for c, span in self.large:
            np.dot(values[span], weights[c], out=out[span])
        return out

    def added(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each class, the products of its rows' values on the left and on the right, added up."""
        out = self._spread(left).swapaxes(1, 2) @ self._spread(right)
        for c, span in self.large:
            np.dot(left[span].T, right[span], out=out[c])
        return out


def log_probabilities(states: np.ndarray, targets: np.ndarray, weights: Weights) -> np.ndarray:
    """Natural logarithms of the targets' probabilities after these states."""
    states = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)

    def chosen(scores: np.ndarray, columns: np.ndarray) -> np.ndarray:
        powers, total = _powers(scores)
        return np.log(powers[np.arange(len(columns)), columns]) - np.log(total)

    out = chosen(states @ weights.group, targets // WORDS_PER_CLASS).astype(np.float64)
    own = _ByClass(targets)
    out[own.at] += chosen(own.times(states[own.at], weights.member), targets[own.at] % WORDS_PER_CLASS)
    return out


class Lanes:
    """Texts dealt to lanes of similar length, the longest lane first.

    ``ids`` are the words of all texts one after another, each text with its end;
    ``bounds`` are the texts' limits in it.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, lanes: int):
        sizes = np.diff(bounds)
        lanes = max(1, min(lanes, len(sizes)))
        # Every text, the longest first, goes to the lane with the fewest words.
        by_size = np.argsort(-sizes, kind="stable")
        filled, lane = [(0, k) for k in range(lanes)], []
        for size in sizes[by_size].tolist():
            words, k = filled[0]
            heapreplace(filled, (words + size, k))
            lane.append(k)
        lane = np.array(lane, np.int64)
        total = np.bincount(lane, sizes[by_size], lanes).astype(np.int64)
        place = np.argsort(np.argsort(-total, kind="stable"))
        texts = by_size[np.argsort(place[lane], kind="stable")]
        self.length = np.sort(total)[::-1]
        self.begin = np.cumsum(self.length) - self.length
        starts = np.cumsum(sizes[texts]) - sizes[texts]
        #: Where each word of the lanes stands in ``ids``.
        self.source = np.arange(len(ids)) + np.repeat(bounds[:-1][texts] - starts, sizes[texts])
        self.targets = ids[self.source]
        self.opens = np.zeros(len(ids), bool)
        self.opens[starts] = True
        self.inputs = np.where(self.opens, 0, np.roll(self.targets, 1))

    def windows(self, steps: int):
        """Yield for each window the positions of its words, a row for each step and a column for each lane
        still running, and whether these are words of the lane, which may end within the window."""
        total = int(self.length[0]) if len(self.length) else 0
        for first in range(0, total, steps):
            step = np.arange(first, min(first + steps, total))[:, None]
            running = int(np.searchsorted(-self.length, -first, "left"))
            yield np.minimum(self.begin[:running] + step, len(self.inputs) - 1), step < self.length[:running]


def score(ids: np.ndarray, bounds: np.ndarray, weights: Weights) -> np.ndarray:
    """Natural logarithm of each word's probability after all words of its text before it."""
    lanes = Lanes(ids, bounds, SCORING_LANES)
    out = np.zeros(len(ids))
    state = np.zeros((len(lanes.length), UNITS), np.float32)
    of_words, of_state = _by_gate(weights.word), _by_gate(weights.state)
    for at, runs in lanes.windows(SCORING_STEPS):
        inputs, opens = lanes.inputs[at], lanes.opens[at]
        states = np.empty((*at.shape, UNITS), np.float32)
        state = state[: at.shape[1]]
        for t, opened in enumerate(opens.any(1).tolist()):
            if opened:
                state = state * ~opens[t, :, None]
            state, _ = _step(of_words.take(inputs[t], axis=1), state, of_state)
            states[t] = state
        at = at[runs]
        out[lanes.source[at]] = log_probabilities(states[runs], lanes.targets[at], weights)
    return out


def _lower(values: np.ndarray, total: np.ndarray, change: np.ndarray) -> None:
    """Lower the loss, in steps that shrink where much has been learned, as the squares in ``total`` tell."""
    step = change * change
    total += step
    np.sqrt(total, out=step)
    change *= RATE
    change /= step
    values -= change


def train(ids: np.ndarray, bounds: np.ndarray, weights: Weights) -> Weights:
    """Weights after one pass over these texts, by truncated backpropagation."""
    weights = weights.replaced(weights.flat())
    squares = {f.name: np.full_like(getattr(weights, f.name), 1e-2) for f in fields(weights)}

    def learn(name: str, change: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Change the weights of this name, or some rows of them, against ``change``, which is used up."""
        values, total = getattr(weights, name), squares[name]
        if rows is None:
            size = max(1, PART // change[0].size)
            for at in range(0, len(change), size):
                part = slice(at, at + size)
                _lower(values[part], total[part], change[part])
        else:
            some, seen = values.take(rows, axis=0), total.take(rows, axis=0)
            _lower(some, seen, change)
            values[rows], total[rows] = some, seen

    lanes = Lanes(ids, bounds, TRAINING_LANES)
    state = np.zeros((len(lanes.length), UNITS), np.float32)
    for at, runs in lanes.windows(TRAINING_STEPS):
        state = _learn_window(at, runs, state[: at.shape[1]], lanes, weights, learn)
    return weights


def _learn_outputs(states: np.ndarray, targets: np.ndarray, weights: Weights, learn) -> np.ndarray:
    """Learn to tell the classes and the words of each apart; what this asks of the states."""

    def errors(scores: np.ndarray, columns: np.ndarray) -> np.ndarray:
        powers, total = _powers(scores)
        total *= TRAINING_LANES
        powers /= total[:, None]
        powers[np.arange(len(columns)), columns] -= np.float32(1 / TRAINING_LANES)
        return powers

    groups = errors(states @ weights.group, targets // WORDS_PER_CLASS)
    pull = groups @ weights.group[:-1].T
    by_class = _ByClass(targets)
    own = states.take(by_class.at, axis=0)
    inside = errors(by_class.times(own, weights.member), targets[by_class.at] % WORDS_PER_CLASS)
    pull[by_class.at] += by_class.times(inside, weights.member[:, :-1].swapaxes(1, 2))
    learn("member", by_class.added(own, inside))
    learn("group", states.T @ groups)
    return pull


def _learn_window(at: np.ndarray, runs: np.ndarray, state: np.ndarray, lanes: Lanes, weights: Weights,
                  learn) -> np.ndarray:
    """Learn from one window of all lanes, which begin it in ``state``; the state after it."""
    inputs, opens = lanes.inputs[at], lanes.opens[at]
    opening = opens.any(1).tolist()
    gates, of_state = _by_gate(weights.word.take(inputs, axis=0)), _by_gate(weights.state)
    before, inner = np.empty((2, *at.shape, UNITS), np.float32)
    states = np.ones((*at.shape, UNITS + 1), np.float32)
    for t, opened in enumerate(opening):
        if opened:
            state = state * ~opens[t, :, None]
        before[t] = state
        state, inner[t] = _step(gates[t], state, of_state)
        states[t, :, :UNITS] = state

    # Nothing is asked of a lane's states after its end, so nothing is learned from them.
    if runs.all():
        pull = _learn_outputs(states.reshape(-1, UNITS + 1), lanes.targets[at.reshape(-1)], weights, learn).reshape(before.shape)
    else:
        pull = np.zeros_like(before)
        pull[runs] = _learn_outputs(states[runs], lanes.targets[at[runs]], weights, learn)

    # How much the state's part of each gate changes the state.
    keep, use, new = gates.swapaxes(0, 1)
    free, change = 1 - keep, np.empty((*at.shape, 3, UNITS), np.float32)
    np.multiply((before - new) * keep, free, out=change[:, :, 0])
    of_new = free * (1 - new * new)
    through = of_new * use
    np.multiply(through, inner * (1 - use), out=change[:, :, 1])
    change[:, :, 2] = through
    back = np.ascontiguousarray(weights.state.T)
    later = np.zeros_like(state)
    for t in reversed(range(len(at))):
        asked, part = pull[t], change[t]
        asked += later
        part *= asked[:, None]
        later = part.reshape(-1, 3 * UNITS) @ back
        later += asked * keep[t]
        if opening[t]:
            later *= ~opens[t, :, None]
    rows = change.reshape(-1, 3 * UNITS)
    learn("state", np.clip(before.reshape(-1, UNITS).T @ rows, -1, 1))
    # The word's part of the last gate is not weighed by how much of the state is used.
    np.multiply(of_new, pull, out=change[:, :, 2])
    words, changes = _added_by_word(inputs.reshape(-1), rows)
    learn("word", np.clip(changes, -1, 1), words)
    return state


def _added_by_word(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once, and the sum of its rows."""
    order = np.argsort(words.astype(np.uint16), kind="stable")
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    sizes = np.diff(first, append=len(words))
    out = rows.take(order[first], axis=0)
    # Only rows of repeated words are added up, once they lie together; as complex numbers, two at once.
    several = sizes > 1
    if several.any():
        together = rows.take(order[np.repeat(several, sizes)], axis=0).view(np.complex64)
        begin = np.cumsum(sizes[several]) - sizes[several]
        out[several] = np.add.reduceat(together, begin, axis=0).view(np.float32)
    return words[first], out
