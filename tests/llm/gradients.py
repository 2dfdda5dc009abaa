"""Check hand-written backpropagation against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from loamlake.llm.learning import Weights


def perturb_weights(weights: Weights) -> Weights:
    """Return the weights in double precision, with Gaussian noise added so that none is zero."""
    rng = np.random.default_rng(0)
    return {
        name: value + 0.3 * rng.normal(size=value.shape)
        for name, value in weights.items()
    }


def assert_gradients_match_numerical(
    loss_and_grad_fn: Callable[[Weights], tuple], weights: Weights
) -> None:
    """Assert that each weight array's gradient matches a central difference along a random direction."""
    rng = np.random.default_rng(1)
    gradients = loss_and_grad_fn(weights)[1]
    for name, value in weights.items():
        step = 1e-7 * rng.normal(size=value.shape)
        loss_plus, loss_minus = (
            loss_and_grad_fn(weights | {name: value + sign * step})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradients[name] * step), rel=1e-4, abs=1e-14
        ), name
