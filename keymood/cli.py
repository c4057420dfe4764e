"""The command line: run a ready-made job, run one stage of the pipeline as a stream, or ask a question."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keymood.models.linear import LINEAR_WEIGHTS_SCHEMA, LinearClassifier
from keymood.models.scoring import (
    SentimentModel,
    labelled_examples,
    model_mentions,
    predict_texts,
    read_network,
)
from keymood.models.tagger import NounTagger
from keymood.models.versions import ModelStore, NoModelError
from keymood.operators.decoding import decode_processed_messages
from keymood.operators.serving import DEFAULT_MINUTES
from keymood.operators.word_lists import WordLists
from keymood.plans.catalog import JOBS
from keymood.schemas import TABLES
from keymood.session import prepare_for_json, create_small_df
from keymood.sources.starter_lists import starter_word_lists
from keymood.sources.tables import read_word_lists
from keymood.sources.topics import Topic, TopicSettings, open_topic
from keymood.streaming.counters import KeywordChangelog
from keymood.streaming.enrich import run_enrichment
from keymood.streaming.ingest import DumpPublisher
from keymood.streaming.live import LivePipeline
from keymood.streaming.runner import Run, await_queries
from keymood.streaming.serving import ServingTable
from keymood.streaming.training import StreamTrainer

_TOPIC_HELP = "topic: a folder, or kafka://<servers>/<name>"
_TOPIC_ARGUMENTS = "--max-per-trigger --messages-per-file --read-option --write-option"


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_ARGUMENT = {
    "type": _option,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

_ARGUMENTS = {
    "job": {"choices": JOBS, "metavar": "JOB", "help": "a name from `keymood jobs`"},
    "keywords": {"nargs": "+", "help": "the keywords to show side by side"},
    "texts": {"nargs": "+", "help": "the texts to score"},
    "--tables": {"required": True, "help": "folder of input tables"},
    "--store": {
        "help": "folder for what the job stores; by default a new one under spark.checkpoint.dir"
    },
    "--save": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "--dumps": {"required": True, "help": "folder of NDJSON files"},
    "--raw": {"required": True, "help": f"raw {_TOPIC_HELP}"},
    "--processed": {"required": True, "help": f"processed {_TOPIC_HELP}"},
    "--snapshots": {"required": True, "help": f"snapshot {_TOPIC_HELP}"},
    "--output": {
        "required": True,
        "help": "folder for this stage's checkpoint and tables; reuse it to resume",
    },
    "--interval": {
        "help": "keep running and look for data this often, e.g. '10 seconds'"
    },
    "--max-per-trigger": {
        "type": int,
        "help": "most messages in one micro-batch; by default all that wait",
    },
    "--messages-per-file": {
        "type": int,
        "default": TopicSettings.messages_per_file,
        "help": "most messages in one file of a folder topic; give all stages the same (default %(default)s)",
    },
    "--read-option": {
        **_KEY_VALUE_ARGUMENT,
        "help": "option for reading topics, e.g. kafka.fetch.min.bytes=1024; repeatable",
    },
    "--write-option": {
        **_KEY_VALUE_ARGUMENT,
        "help": "option for writing topics, e.g. kafka.linger.ms=100; repeatable",
    },
    "--tagger": {
        "help": "find nouns in context, with what `run extract_nouns_in_context --store` saved here"
    },
    "--word-lists": {
        "help": "folder with word_lexicon and text_rewrites; by default small built-in lists"
    },
    "--network": {"help": "folder with model_checkpoints and subword_vocab"},
    "--classifier": {"help": "output folder of `keymood train`"},
    "--serving": {"required": True, "help": "output folder of `keymood serve`"},
    "--retries": {
        "type": int,
        "default": 3,
        "help": "restarts after a failure (default %(default)s)",
    },
    "--retry-delay": {
        "type": float,
        "default": 30,
        "help": "seconds before a restart (default %(default)s)",
    },
    "--stop-early": {
        "action": "store_true",
        "help": "stop once a batch's loss is below 0.55",
    },
    "--idle-limit": {
        "type": float,
        "default": 1200,
        "help": "dry seconds that end training (default %(default)s)",
    },
    "--minutes": {
        "type": int,
        "default": DEFAULT_MINUTES,
        "help": "freshness limit, 1 to 1440 (default %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except NoModelError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keymood",
        description="Keyword sentiment over tables and streams of comments.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable[[Namespace], None],
        arguments: str,
        needs_model: bool | None = None,
    ) -> None:
        command = commands.add_parser(
            action.__name__.strip("_"), help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for name in arguments.split():
            command.add_argument(name, **_ARGUMENTS[name])
        if needs_model is not None:
            model = command.add_mutually_exclusive_group(required=needs_model)
            for name in ("--network", "--classifier"):
                model.add_argument(name, **_ARGUMENTS[name])

    add(_jobs, "")
    add(_run, f"job --tables --store --save {_TOPIC_ARGUMENTS}")
    add(_ingest, f"--dumps --raw --output --interval {_TOPIC_ARGUMENTS}")
    enriching = "--word-lists --tagger --retries --retry-delay"
    add(
        _enrich, f"--raw --processed --output --interval {enriching} {_TOPIC_ARGUMENTS}"
    )
    add(
        _train,
        f"--processed --output --interval --stop-early --idle-limit {_TOPIC_ARGUMENTS}",
    )
    add(
        _score,
        f"--processed --snapshots --output --interval {_TOPIC_ARGUMENTS}",
        needs_model=True,
    )
    add(_serve, f"--snapshots --output --interval {_TOPIC_ARGUMENTS}")
    add(
        _live,
        f"--dumps --output --word-lists --interval {_TOPIC_ARGUMENTS}",
        needs_model=False,
    )
    add(_lookup, "keywords --serving --minutes")
    add(_predict, "texts --word-lists", needs_model=True)
    return parser


def _jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:38}{job.__doc__.splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    job = JOBS[options.job]
    accepted = inspect.signature(job).parameters
    if options.store and "output" not in accepted:
        raise SystemExit(f"{options.job} stores nothing; use --save to keep its result")
    if _build_topic_settings(options) != TopicSettings() and "settings" not in accepted:
        raise SystemExit(f"{options.job} takes no topic settings")
    offered = {"output": options.store, "settings": _build_topic_settings(options)}
    result = job(
        _spark(),
        options.tables,
        **{name: value for name, value in offered.items() if name in accepted},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _ingest(options: Namespace) -> None:
    """Publish new dump files to the raw topic in event-time order."""
    await_queries(
        DumpPublisher(_open_topic(options.raw, options), options.output).start(
            options.dumps, _progress(options)
        )
    )


def _enrich(options: Namespace) -> None:
    """Clean, label and extract keywords from the raw topic into the processed topic."""
    raw = _open_topic(options.raw, options)
    processed = _open_topic(options.processed, options)
    lists = _load_word_lists(options)
    keywords = "nouns"
    if options.tagger:
        keywords = NounTagger.load(
            ModelStore(_spark(), options.tagger, LINEAR_WEIGHTS_SCHEMA).read(), lists
        ).extract_nouns
    run_enrichment(
        raw,
        processed,
        lists,
        _progress(options),
        options.retries,
        options.retry_delay,
        keywords,
    )


def _train(options: Namespace) -> None:
    """Train a classifier on the processed topic."""
    trainer = StreamTrainer(_spark(), options.output, stop_early=options.stop_early)
    trainer.train(
        labelled_examples(_processed_stream(options)),
        _progress(options),
        options.idle_limit,
    )


def _score(options: Namespace) -> None:
    """Score the processed topic and publish each keyword's running counts to the snapshot topic."""
    to_mentions = partial(model_mentions, model=_model(options))
    changelog = KeywordChangelog(
        _open_topic(options.snapshots, options), options.output, "wall", to_mentions
    )
    await_queries(changelog.start(_processed_stream(options), _progress(options)))


def _serve(options: Namespace) -> None:
    """Keep the table of each keyword's latest snapshot."""
    snapshots = _open_topic(options.snapshots, options)
    await_queries(
        *ServingTable(_spark(), options.output).start(snapshots, _progress(options))
    )


def _live(options: Namespace) -> None:
    """Run all stages as standing streams; the serving table is kept in <output>/serving."""
    lists = _load_word_lists(options)
    model = _model(options)
    interval = options.interval or "5 seconds"
    topics = _build_topic_settings(options)
    with LivePipeline(
        _spark(), options.dumps, lists, options.output, interval, model, topics
    ) as pipeline:
        pipeline.run_forever()


def _lookup(options: Namespace) -> None:
    """Show the current sentiment of one or more keywords."""
    asked = [
        {"request_id": number, "keyword": keyword, "max_age_minutes": options.minutes}
        for number, keyword in enumerate(options.keywords)
    ]
    answers = ServingTable(_spark(), options.serving).answer(
        create_small_df(_spark(), asked, TABLES["lookup_requests"])
    )
    answers.orderBy("request_id").drop("request_id").show(len(asked), truncate=60)


def _predict(options: Namespace) -> None:
    """Score free text."""
    texts = create_small_df(
        _spark(), [{"text": text} for text in options.texts], "text STRING"
    )
    predict_texts(texts, _load_word_lists(options), _model(options), "text").show(
        len(options.texts), truncate=60
    )


def _spark() -> SparkSession:
    spark = SparkSession.builder.appName("keymood").getOrCreate()
    prepare_for_json(spark)
    return spark


def _build_topic_settings(options: Namespace) -> TopicSettings:
    reading = dict(options.read_option)
    writing = dict(options.write_option)
    return TopicSettings(
        options.max_per_trigger, options.messages_per_file, reading, writing
    )


def _open_topic(location: str, options: Namespace) -> Topic:
    return open_topic(_spark(), location, _build_topic_settings(options))


def _progress(options: Namespace) -> Run:
    return Run(f"{options.output}/checkpoint", options.interval)


def _processed_stream(options: Namespace) -> DataFrame:
    return decode_processed_messages(_open_topic(options.processed, options).follow())


def _load_word_lists(options: Namespace) -> WordLists:
    return (
        read_word_lists(_spark(), options.word_lists)
        if options.word_lists
        else starter_word_lists(_spark())
    )


def _model(options: Namespace) -> SentimentModel | None:
    if options.classifier:
        return LinearClassifier.load(
            ModelStore(
                _spark(), f"{options.classifier}/versions", LINEAR_WEIGHTS_SCHEMA
            ).read()
        )
    return read_network(_spark(), options.network) if options.network else None
