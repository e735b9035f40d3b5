"""Tests for utilities shared by the corpus operators."""

import subprocess
import sys

from pulsegrid.llm.documents import broadcast_with_code
from pulsegrid.llm.packed import PackedTexts


def test_broadcast_can_be_unpickled_without_pulsegrid_installed(spark):
    broadcast = broadcast_with_code(spark, PackedTexts(b"ab", [0, 2]))
    script = "import pickle, sys; sys.modules['pulsegrid'] = None; "
    script += "assert pickle.load(open(sys.argv[1], 'rb')).offsets == [0, 2]"
    subprocess.run([sys.executable, "-c", script, broadcast._path], check=True)
