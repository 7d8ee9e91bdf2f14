"""The examples in the README run as written."""

import re
from pathlib import Path

from tests.support import data_dir


def test_readme_examples_run(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": data_dir("sf0.001"), "out_dir": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("iqr", "f1_score", "auc", "chunk_accuracy")
    )
