"""Check hand-written backpropagation against finite differences."""

import numpy as np
import pytest


def perturb_weights(weights):
    """Return float64 weights with Gaussian noise added to avoid special initial values."""
    rng = np.random.default_rng(1)
    return {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in weights.items()
    }


def assert_gradients(weights, gradients, loss_fn):
    rng = np.random.default_rng(2)
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name
