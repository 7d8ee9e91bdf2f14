"""Check that the examples in the package README run as written."""

import re
from importlib import resources

from tests.support import data_dir


def test_readme_examples_run(spark, capsys):
    readme = (resources.files("tallygrove.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    namespace = {"spark": spark, "data_dir": data_dir("sf0.001")}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout for expected in ("document_offset", "src1", "neighbour_id")
    )
