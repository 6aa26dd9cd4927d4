import os
import sys
from pathlib import Path

# Python workers import the package by path, wherever the tests are started from.
root = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, root)
