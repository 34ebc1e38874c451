import subprocess
import sys

from tenantferry.llm.jaccard import Threshold
from tenantferry.llm.tables import broadcast


def test_broadcast_deserializes_without_package_installed(spark, tmp_path):
    broadcast_var = broadcast(spark, Threshold.of(0.8))
    script = f"import pickle; print(pickle.load(open({broadcast_var._path!r}, 'rb')).least_overlap(10))"
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], cwd=tmp_path, text=True
        )
        == "8\n"
    )
