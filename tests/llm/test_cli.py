import pytest

from hustings.llm import cli
from hustings.llm.token_files import read_token_files
from tests.comparison import tuples
from tests.llm.corpus import documents, replace_random_words, generate_text


def test_commands_chain_into_pipeline(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    text = generate_text(0, 60)
    rows = [
        (1, text, "a"),
        (2, text, "a"),
        (3, replace_random_words(text, 0, 3), "a"),
        (4, generate_text(1, 60), "b"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "0"))
    steps = [
        ["drop-copies"],
        ["drop-near-copies", "--threshold", "0.5"],
        ["mix", "--weights", "1", "2", "--budget", "1.5"],
        ["write-tokens", "--tokenizer", str(tokenizer_dir / "byte_bpe_50k.json")],
    ]
    for i, (command, *options) in enumerate(steps):
        cli.main(
            [command, str(tmp_path / str(i)), str(tmp_path / str(i + 1)), *options]
        )
    assert tuples(read_token_files(spark, str(tmp_path / "4")), "doc_id") == [
        (2,),
        (4,),
        (4,),
    ]


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["filter-quality", "in", "out"])
    assert "--labels" in capsys.readouterr().err
