import math
from statistics import median

import numpy as np
import pytest

from ebbline.learning import presets
from ebbline.operators.encoding import Encoding


class StubCrossValidator:
    """Cross-validation stub whose score peaks at C = 0.1."""

    def fold_aucs(self, candidates):
        return [[-abs(math.log10(settings.C) + 1), None] for settings in candidates]


def test_grid_sizes():
    assert [
        math.prod(map(len, grid.values())) for grid in presets.PARAM_GRIDS.values()
    ] == [3, 24, 48]
