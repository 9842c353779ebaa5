"""The training kernel and its Spark orchestration against plain NumPy loops."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest

from fleetlearn.operators import nn
from fleetlearn.schema import N_WEIGHTS


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(20, 9)), rng.normal(size=20) * 3 + 10
    w = nn.glorot_init(1, out_bias=5.0)
    g = nn.gradient(w, x, y)
    eps = 1e-6
    num = np.array([(nn.sse(w + eps * e, x, y) - nn.sse(w - eps * e, x, y)) / (2 * eps) / len(y) for e in np.eye(N_WEIGHTS)])
    assert np.allclose(g, num, rtol=1e-4, atol=1e-6)


def _rows(spark, n=300, devices=("a", "b", "c"), seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 9))
    y = 60 + x @ np.linspace(1, 3, 9) + rng.normal(size=n)
    splits = ["train" if i % 5 else "val" for i in range(n)]
    data = [(i + 1, devices[i % len(devices)], splits[i], *map(float, x[i]), float(y[i])) for i in range(n)]
    cols = "reading_id bigint, dev_id string, split string, " + ", ".join(f"z{i} double" for i in range(9)) + ", y double"
    return spark.createDataFrame(data, cols), x, y, splits


def _adam_epochs(w, x, y, epochs, seed_parts, batch=512, lr=0.01, opt=None):
    opt = opt or nn.Adam(N_WEIGHTS, lr)
    return nn.train_epochs(w, x, y, epochs, batch, opt, nn.stable_seed(*seed_parts)), opt


#: Trains one shard of 400 MB in a process that may take 200 MB more than it has.
LARGE_SHARD = """
import resource
import numpy as np
import pandas as pd
from fleetlearn.operators import nn, training as tr

tr.SPOOL_BYTES = 2**25
block = np.random.default_rng(0).normal(size=(50_000, 10)).tobytes()
frames = (pd.DataFrame({"client": ["a"], "shard": [0], "role": [0], "rows": [bytes(bytearray(block))]}) for _ in range(100))
used = next(int(line.split()[1]) * 1024 for line in open("/proc/self/status") if line.startswith("VmData"))
resource.setrlimit(resource.RLIMIT_DATA, (used + 200 * 2**20,) * 2)
for shard in tr._shards(frames):
    rows = tr._local_round(shard, {0: nn.glorot_init(1).tolist()}, (1,), tr.TrainConfig(batch=65_536, shards=1), 1)
    print(len(shard.y), all(np.isfinite(r[2]) for r in rows))
"""


@pytest.mark.skipif(sys.platform != "linux", reason="memory limits differ elsewhere")
def test_a_shard_larger_than_memory_trains():
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path), "OPENBLAS_NUM_THREADS": "1"}
    done = subprocess.run([sys.executable, "-c", LARGE_SHARD], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.split() == ["5000000", "True"], done.stderr[-2000:]


def test_networks_trained_side_by_side_equal_those_trained_alone():
    rng = np.random.default_rng(3)
    runs, alone = [], []
    for i, (n, epochs) in enumerate([(1, 1), (130, 5), (64, 3), (700, 1), (129, 2)]):
        x, w = rng.normal(size=(n, 9)), nn.glorot_init(i, out_bias=80.0)
        y = 80 + x @ np.arange(9.0)
        alone.append(nn.train_epochs(w, x, y, epochs, 64, nn.Adam(N_WEIGHTS), i))
        runs.append(nn.Run(w, x, y, epochs, nn.Adam(N_WEIGHTS), i))
    assert np.allclose(nn.train_together(runs, 64), alone, rtol=1e-9, atol=1e-9)
    assert [r.opt.t for r in runs] == [1, 15, 3, 11, 6] and nn.train_together([], 64) == []
