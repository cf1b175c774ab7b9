from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from varitide import llm

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['varitide'] = None; pickle.load(sys.stdin.buffer)"
)


def test_helpers_unpickle_on_executor_without_package_installed():
    module_names = [
        module.name for module in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    helpers = [
        value
        for module_name in module_names
        for value in vars(importlib.import_module(module_name)).values()
        if callable(value) and getattr(value, "__module__", None) == module_name
    ]
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT]
    subprocess.run(command, input=cloudpickle.dumps(helpers), check=True)
