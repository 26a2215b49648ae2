"""Small gradient-boosted trees for bounded samples of candidate features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from hitwave.llm.learning import logistic


@dataclass
class BoostedTrees:
    """Boosted trees of logistic loss, with second-order leaf values."""

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    ridge: float = 1.0
    base: float = 0.0
    grown: list[dict] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = logistic(margin)
            tree = self._grow(x, p - y, p * (1 - p), self.depth)
            self.grown.append(tree)
            margin += self._apply(tree, x)
        return self

    def _grow(self, x: np.ndarray, gradient: np.ndarray, curve: np.ndarray, depth: int) -> dict:
        g, h = gradient.sum(), curve.sum()
        leaf = {"value": -self.rate * g / (h + self.ridge)}
        if not depth or len(x) < 2:
            return leaf
        best, split = 1e-6, None
        for k in range(x.shape[1]):
            order = np.argsort(x[:, k], kind="stable")
            values = x[order, k]
            left_g, left_h = np.cumsum(gradient[order])[:-1], np.cumsum(curve[order])[:-1]
            gain = left_g**2 / (left_h + self.ridge) + (g - left_g) ** 2 / (h - left_h + self.ridge) - g**2 / (h + self.ridge)
            gain[values[1:] == values[:-1]] = 0
            if gain.max() > best:
                at = int(gain.argmax())
                best, split = float(gain[at]), (k, float(values[at] + values[at + 1]) / 2)
        if split is None:
            return leaf
        left = x[:, split[0]] <= split[1]
        return {"feature": split[0], "limit": split[1], "left": self._grow(x[left], gradient[left], curve[left], depth - 1), "right": self._grow(x[~left], gradient[~left], curve[~left], depth - 1)}

    def _apply(self, tree: dict, x: np.ndarray) -> np.ndarray:
        if "value" in tree:
            return np.full(len(x), tree["value"])
        left, out = x[:, tree["feature"]] <= tree["limit"], np.empty(len(x))
        out[left], out[~left] = self._apply(tree["left"], x[left]), self._apply(tree["right"], x[~left])
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        return logistic(self.base + sum(self._apply(tree, x) for tree in self.grown))
