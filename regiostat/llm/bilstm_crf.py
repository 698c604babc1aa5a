"""A character tagger in numpy: a bidirectional LSTM whose tags are chosen by a linear-chain CRF."""

from __future__ import annotations

import numpy as np

OTHER_LETTER = 128  # stands for every character beyond ASCII


def character_codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), OTHER_LETTER).astype(np.int64)


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Tags every character of equally long windows; codes have the shape (time, window)."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        near = lambda *shape: rng.normal(0, 0.2, shape)
        self.p = {"out": near(2 * hidden, tags), "out_bias": np.zeros(tags), "cross": np.zeros((tags, tags)),
                  "start": np.zeros(tags)}
        for way in ("f", "b"):
            # The letter table holds each character's share of the four gates; forgetting starts off.
            self.p |= {f"{way}_letter": near(OTHER_LETTER + 1, 4 * hidden), f"{way}_back": near(hidden, 4 * hidden)}
            self.p[f"{way}_letter"][:, hidden:2 * hidden] += 1

    def _lstm(self, codes, way, keep):
        h = np.zeros((codes.shape[1], self.hidden))
        c, size, outs, steps = h, self.hidden, [], []
        for letters in codes:
            z = self.p[f"{way}_letter"][letters] + h @ self.p[f"{way}_back"]
            gates, new = sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            if keep:
                steps.append((letters, h, before, i, f, o, new, bent))
            h = o * bent
            outs.append(h)
        return np.array(outs), steps

    def _lstm_back(self, steps, d_out, way, grads):
        d_h = d_c = np.zeros((d_out.shape[1], self.hidden))
        all_letters, all_d = [], []
        for (letters, h, before, i, f, o, new, bent), d in zip(reversed(steps), d_out[::-1]):
            d_h = d_h + d
            d_c = d_c + d_h * o * (1 - bent ** 2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * bent * o * (1 - o),
                                  d_c * i * (1 - new ** 2)], axis=1)
            all_letters.append(letters)
            all_d.append(d_z)
            grads[f"{way}_back"] += h.T @ d_z
            d_h, d_c = d_z @ self.p[f"{way}_back"].T, d_c * f
        np.add.at(grads[f"{way}_letter"], np.concatenate(all_letters), np.concatenate(all_d))

    def emissions(self, codes, keep=False):
        """A score for each tag of each character: (time, window, tag)."""
        forward, f_steps = self._lstm(codes, "f", keep)
        backward, b_steps = self._lstm(codes[::-1], "b", keep)
        states = np.concatenate([forward, backward[::-1]], axis=2)
        return states @ self.p["out"] + self.p["out_bias"], (states, f_steps, b_steps)

    def loss(self, codes, gold):
        """Mean negative log-likelihood of the gold tags and its gradients."""
        e, (states, f_steps, b_steps) = self.emissions(codes, keep=True)
        time, n, tags = e.shape
        cross, rows = self.p["cross"], np.arange(n)
        ahead = [self.p["start"] + e[0]]
        for t in range(1, time):
            ahead.append(log_sum(ahead[-1][:, :, None] + cross, 1) + e[t])
        total = log_sum(ahead[-1], 1)
        behind = np.zeros((n, tags))
        d_e, d_cross = np.zeros_like(e), np.zeros_like(cross)
        for t in range(time - 1, -1, -1):
            d_e[t] = np.exp(ahead[t] + behind - total[:, None])
            if t:
                step = e[t] + behind
                pair = ahead[t - 1][:, :, None] + cross + step[:, None, :]
                d_cross += np.exp(pair - total[:, None, None]).sum(0)
                behind = log_sum(cross + step[:, None, :], 2)
        score = self.p["start"][gold[0]] + e[np.arange(time)[:, None], rows, gold].sum(0) + cross[gold[:-1], gold[1:]].sum(0)
        d_e[np.arange(time)[:, None], rows, gold] -= 1
        np.add.at(d_cross, (gold[:-1], gold[1:]), -1)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["cross"], grads["start"] = d_cross, d_e[0].sum(0)
        grads["out"] = np.einsum("tnh,tnk->hk", states, d_e)
        grads["out_bias"] = d_e.sum((0, 1))
        d_states = d_e @ self.p["out"].T
        self._lstm_back(f_steps, d_states[:, :, :self.hidden], "f", grads)
        self._lstm_back(b_steps, d_states[::-1, :, self.hidden:], "b", grads)
        return (total - score).mean(), {k: g / n for k, g in grads.items()}

    def fit(self, codes, gold, rounds: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 11):
        """Adam over shuffled batches; windows are columns."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for r in range(rounds):
            order = rng.permutation(codes.shape[1])
            for at in range(0, len(order), batch):
                part = order[at:at + batch]
                _, grads = self.loss(codes[:, part], gold[:, part])
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.p[k] -= (rate * 0.8 ** r * (mean[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8))
        return self

    def decode(self, codes) -> np.ndarray:
        """The most probable tags of each window as a whole: (time, window)."""
        e, _ = self.emissions(codes)
        best, back = self.p["start"] + e[0], []
        for scores in e[1:]:
            ways = best[:, :, None] + self.p["cross"]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores
        tags = [best.argmax(1)]
        for came_from in reversed(back):
            tags.append(came_from[np.arange(len(tags[-1])), tags[-1]])
        return np.array(tags[::-1])
