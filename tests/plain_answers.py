"""Expected results for selected queries, computed row by row in plain Python from a data folder."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product

from tests.helpers import get_distinct_matched_posts, matched_rows, table_rows

ANSWERS = {}


def answer(function):
    ANSWERS[function.__name__] = function
    return function


def _ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def _grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _mode(counts):
    return min(counts, key=lambda value: (-counts[value], value))


def _load_lexicon_entries(folder):
    return {
        (r["lang"], r["drink_type"], r["term"])
        for r in table_rows(folder, "drink_terms")
    }


def _filter_lexicon_languages(folder, rows):
    languages = {lang for lang, _, _ in _load_lexicon_entries(folder)}
    return [row for row in rows if row["lang"] in languages]


def _get_utc_offset(row):
    return (row["user"] or {}).get("utc_offset")


def _get_categories(row):
    return {category for category, _ in row["mentions"]}


def _count_mentions(rows):
    return Counter(category for row in rows for category, _ in row["mentions"])


def _count_exploded_rows(rows):
    return sum(max(1, len(row["mentions"])) for row in rows)


def _group_by_language(rows):
    return _grouped(rows, lambda row: row["lang"]).items()


def _count_tokens(folder):
    return Counter(
        (row["lang"], token) for row in matched_rows(folder) for token in row["tokens"]
    )


def _cells(folder):
    for row in table_rows(folder, "monthly_counts"):
        if (
            row["lang"]
            and re.fullmatch("[0-9]{1,10}", row["count"] or "")
            and int(row["count"])
        ):
            yield row["cube_month"], row["lang"], row["col"] or None, int(row["count"])


@answer
def cube_column_counts(folder):
    rows_by_month = _grouped(
        table_rows(folder, "monthly_counts"), lambda row: row["cube_month"]
    )
    for month, rows in rows_by_month.items():
        columns = ("col", "lang", "utc_offset", "hour", "count")
        yield month, len(rows), *(
            sum(bool(row[column]) for row in rows) for column in columns
        )


@answer
def cube_subtotals(folder):
    volume, mentions = Counter(), Counter()
    for month, lang, category, count in _cells(folder):
        for group_key in product((month, None), (lang, None)):
            volume[group_key] += count
            for category_key in (category, None) if category else ():
                mentions[group_key, category_key] += count
    for (group_key, category_key), count in mentions.items():
        yield *group_key, category_key, count, volume[group_key], count / volume[
            group_key
        ]


@answer
def monthly_share_trend(folder):
    for lang, cells in _grouped(_cells(folder), lambda cell: cell[1]).items():
        for category in {cell[2] for cell in cells} - {None}:
            prev_share = None
            for month, month_cells in sorted(
                _grouped(cells, lambda cell: cell[0]).items()
            ):
                mentions = sum(cell[3] for cell in month_cells if cell[2] == category)
                share = mentions / sum(cell[3] for cell in month_cells)
                yield lang, category, month, mentions, share, prev_share, _ratio(
                    share, prev_share
                )
                prev_share = share


@answer
def language_category_association(folder):
    pairs = Counter()
    languages = Counter()
    categories = Counter()
    for _, lang, category, count in _cells(folder):
        if category:
            pairs[lang, category] += count
            languages[lang] += count
            categories[category] += count
    for lang, category in product(languages, categories):
        observed = pairs[lang, category]
        expected = languages[lang] * categories[category] / pairs.total()
        yield lang, category, observed, expected, observed / expected, (
            observed - expected
        ) / math.sqrt(expected)


@answer
def profile_comparison(folder):
    rows = matched_rows(folder)
    multilingual = _filter_lexicon_languages(folder, rows)
    bilingual = [
        row
        for row in rows
        if row["lang"] in ("en", "es") and _get_utc_offset(row) is not None
    ]
    for profile, profile_rows in [
        ("full", multilingual),
        ("published", multilingual),
        ("bilingual", bilingual),
    ]:
        excluded = "alcohol" if profile == "published" else None
        counts = [
            sum(category != excluded for category, _ in row["mentions"])
            for row in profile_rows
        ]
        volume = (
            None if profile == "bilingual" else sum(max(1, count) for count in counts)
        )
        yield profile, len(profile_rows), sum(map(bool, counts)), sum(counts), volume


@answer
def phrase_mentions(folder):
    def tokenize(text):
        return tuple(filter(None, (text or "").lower().split(" ")))

    entries = {
        (row["dict_name"], row["lang"], row["category"], tokenize(row["term"]))
        for row in table_rows(folder, "custom_terms")
        if row["lang"] and row["category"] and len(tokenize(row["term"])) > 1
    }
    lengths = {len(entry[3]) for entry in entries}
    mentions = Counter()
    post_counts = Counter()
    for row in table_rows(folder, "posts"):
        tokens = tokenize(row["text"])
        ngrams = [
            (row["lang"], tokens[i : i + n])
            for n in lengths
            for i in range(len(tokens) - n + 1)
        ]
        mentions.update(ngrams)
        post_counts.update(set(ngrams))
    for dict_name, lang, category, phrase in entries:
        if count := mentions[lang, phrase]:
            yield dict_name, lang, category, " ".join(phrase), count, post_counts[
                lang, phrase
            ]


def _load_lexicon_as_of(folder, as_of):
    entries = _load_lexicon_entries(folder)
    changes = table_rows(folder, "term_changes")
    for change in sorted(
        changes, key=lambda row: (row["changed_at"], row["change_id"])
    ):
        apply_change = {"add": entries.add, "remove": entries.discard}.get(change["op"])
        if apply_change and change["changed_at"] <= as_of:
            apply_change((change["lang"], change["drink_type"], change["term"]))
    return entries


@answer
def mentions_as_of_lexicon(folder):
    change_times = {
        datetime.min,
        *(row["changed_at"] for row in table_rows(folder, "term_changes")),
    }
    timestamped_rows = [row for row in matched_rows(folder) if row["time"]]
    counts = Counter()
    for as_of, rows in _grouped(
        timestamped_rows, lambda r: max(t for t in change_times if t <= r["time"])
    ).items():
        active_entries = _grouped(
            _load_lexicon_as_of(folder, as_of), lambda entry: (entry[0], entry[2])
        )
        for row in rows:
            for token in row["tokens"]:
                for lang, category, _ in active_entries.get((row["lang"], token), ()):
                    counts[f"{row['time']:%Y-%m}", lang, category] += 1
    return [(*key, count) for key, count in counts.items()]


@answer
def restate_after_term_changes(folder):
    old = _load_lexicon_entries(folder)
    new = _load_lexicon_as_of(folder, datetime.max)
    token_counts = _count_tokens(folder)
    for (lang, category), entries in _grouped(
        old | new, lambda entry: entry[:2]
    ).items():
        subsets = (old, new, new - old, old - new)
        yield lang, category, *(
            sum(token_counts[lang, e[2]] for e in entries if e in subset)
            for subset in subsets
        )


def _group_posts_by_entry(rows):
    posts_by_entry = defaultdict(list)
    for row in rows:
        for category, term in row["mentions"]:
            posts_by_entry[row["lang"], category, term].append(row)
    return posts_by_entry


@answer
def lexicon_coverage(folder):
    posts_by_entry = _group_posts_by_entry(matched_rows(folder))
    for entries in _grouped(
        _load_lexicon_entries(folder), lambda entry: entry[:2]
    ).values():
        total = sum(len(posts_by_entry[entry]) for entry in entries)
        for entry in entries:
            post_ids, author_ids = (
                {row[key] for row in posts_by_entry[entry]}
                for key in ("post_id", "user_id")
            )
            count = len(posts_by_entry[entry])
            yield *entry, count, len(post_ids), len(author_ids - {None}), _ratio(
                count, total
            )


@answer
def tokenizer_recall_gain(folder):
    def strip_accents(word):
        decomposed = unicodedata.normalize("NFD", word)
        return "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")

    token_counts = _count_tokens(folder)
    word_counts = Counter()
    unaccented_counts = Counter()
    for row in table_rows(folder, "posts"):
        runs = groupby(
            (row["text"] or "").lower(), lambda c: unicodedata.category(c)[0] in "LMN"
        )
        for word in ("".join(run) for is_word, run in runs if is_word):
            word_counts[row["lang"], word] += 1
            unaccented_counts[row["lang"], strip_accents(word)] += 1
    for (lang, category), entries in _grouped(
        _load_lexicon_entries(folder), lambda entry: entry[:2]
    ).items():
        terms = [term for _, _, term in entries]
        exact_counts = (
            sum(counts[lang, term] for term in terms)
            for counts in (token_counts, word_counts)
        )
        yield lang, category, *exact_counts, sum(
            unaccented_counts[lang, term] for term in set(map(strip_accents, terms))
        )


@answer
def misspelt_term_candidates(folder):
    def is_within_one_edit(a, b):
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    token_counts = _count_tokens(folder)
    terms = {(lang, term) for lang, _, term in _load_lexicon_entries(folder)}
    candidates_by_lang = _grouped(token_counts.keys() - terms, lambda key: key[0])
    for lang, term in terms:
        for _, word in candidates_by_lang[lang] if len(term) >= 5 else ():
            if word.isalpha() and is_within_one_edit(word, term):
                yield lang, term, word, token_counts[lang, word], token_counts[
                    lang, term
                ]


@answer
def borrowed_term_mentions(folder):
    entries_by_term = _grouped(_load_lexicon_entries(folder), lambda e: e[2])
    occurrences = Counter()
    post_counts = Counter()
    for row in matched_rows(folder):
        matches = [
            (row["lang"], token, category)
            for token in row["tokens"]
            if row["lang"] not in {lang for lang, _, _ in entries_by_term[token]}
            for category in {category for _, category, _ in entries_by_term[token]}
        ]
        occurrences.update(matches)
        post_counts.update(set(matches))
    return [(*key, count, post_counts[key]) for key, count in occurrences.items()]


@answer
def category_context_words(folder):
    def count_posts_by_word(rows):
        excluded = {term for row in rows for _, term in row["mentions"]} | {""}
        return Counter(word for row in rows for word in set(row["tokens"]) - excluded)

    for lang, rows in _group_by_language(get_distinct_matched_posts(folder)):
        overall_counts = count_posts_by_word(rows)
        for category in _count_mentions(rows):
            category_rows = [row for row in rows if category in _get_categories(row)]
            sort_keys = [
                (-Fraction(n, overall_counts[w]), -n, w)
                for w, n in count_posts_by_word(category_rows).items()
                if n >= 3
            ]
            for rank, (neg_share, neg_count, word) in enumerate(
                sorted(sort_keys)[:10], 1
            ):
                lift = float(-neg_share) / (len(category_rows) / len(rows))
                yield lang, category, word, -neg_count, overall_counts[word], lift, rank


@answer
def term_precision(folder):
    net_votes = Counter()
    for post_id, _, label in {
        tuple(row.values()) for row in table_rows(folder, "sense_labels")
    }:
        net_votes[post_id] += {True: 1, False: -1, None: 0}[label]
    for entry, rows in _group_posts_by_entry(
        get_distinct_matched_posts(folder)
    ).items():
        margins = [net_votes[post_id] for post_id in {row["post_id"] for row in rows}]
        labelled = sum(map(bool, margins))
        confirmed = sum(margin > 0 for margin in margins)
        estimates = _ratio(confirmed, labelled), _ratio(
            len(margins) * confirmed, labelled
        )
        yield *entry, len(margins), labelled, confirmed, *estimates


@answer
def category_cooccurrence(folder):
    for lang, rows in _group_by_language(get_distinct_matched_posts(folder)):
        post_categories = [sorted(_get_categories(row)) for row in rows]
        post_counts = Counter(
            category for categories in post_categories for category in categories
        )
        for (a, b), n in Counter(
            pair
            for categories in post_categories
            for pair in combinations(categories, 2)
        ).items():
            yield lang, a, b, n, post_counts[a], post_counts[b], n * len(rows) / (
                post_counts[a] * post_counts[b]
            )


@answer
def cleaned_language_share(folder):
    deleted_ids = {row["post_id"] for row in table_rows(folder, "delete_notices")}
    for lang, rows in _group_by_language(matched_rows(folder)):
        originals = {row["post_id"]: row for row in rows if row["repost_of_id"] is None}
        clean_rows = [
            row for post_id, row in originals.items() if post_id not in deleted_ids
        ]
        for category, raw_count in _count_mentions(rows).items():
            count = _count_mentions(clean_rows)[category]
            volume = _count_exploded_rows(clean_rows)
            yield lang, category, raw_count / _count_exploded_rows(
                rows
            ), count, volume, _ratio(count, volume)


@answer
def weekday_clock_share(folder):
    def get_local_weekday_hour(row):
        local_time = row["time"] + timedelta(seconds=_get_utc_offset(row))
        return local_time.isoweekday(), local_time.hour

    valid_rows = [
        r for r in matched_rows(folder) if r["time"] and _get_utc_offset(r) is not None
    ]
    for weekday_hour, rows in _grouped(
        _filter_lexicon_languages(folder, valid_rows), get_local_weekday_hour
    ).items():
        for category, count in _count_mentions(rows).items():
            yield category, *weekday_hour, count, _count_exploded_rows(
                rows
            ), count / _count_exploded_rows(rows)


@answer
def hour_share_filled_offsets(folder):
    timestamped_rows = [row for row in matched_rows(folder) if row["time"]]
    rows_with_offset = [
        row
        for row in timestamped_rows
        if _get_utc_offset(row) is not None and row["user_id"] is not None
    ]
    offset_history = _grouped(rows_with_offset, lambda row: row["user_id"])

    def get_local_hour(row):
        offset = _get_utc_offset(row)
        if offset is None:
            prior_rows = [
                r for r in offset_history[row["user_id"]] if r["time"] <= row["time"]
            ]
            if not prior_rows:
                return None
            offset = _get_utc_offset(
                max(prior_rows, key=lambda r: (r["time"], r["post_id"]))
            )
        return (row["time"].hour + offset // 3600) % 24

    for hour, rows in _grouped(
        _filter_lexicon_languages(folder, timestamped_rows), get_local_hour
    ).items():
        filled_counts = _count_mentions(
            row for row in rows if _get_utc_offset(row) is None
        )
        for category, count in (
            _count_mentions(rows).items() if hour is not None else ()
        ):
            yield category, hour, count, filled_counts[category], _count_exploded_rows(
                rows
            ), count / _count_exploded_rows(rows)


@answer
def daily_share_trend(folder):
    timestamped_rows = _filter_lexicon_languages(
        folder, [row for row in matched_rows(folder) if row["time"]]
    )
    daily_rows = _grouped(
        timestamped_rows, lambda row: (row["lang"], row["time"].date())
    )
    first_day, last_day = (agg(day for _, day in daily_rows) for agg in (min, max))
    for lang, category in {entry[:2] for entry in _load_lexicon_entries(folder)}:
        counts, volumes = [], []
        for day in (
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ):
            counts.append(count := _count_mentions(daily_rows[lang, day])[category])
            volumes.append(volume := _count_exploded_rows(daily_rows[lang, day]))
            rolling_share = _ratio(sum(counts[-7:]), sum(volumes[-7:]))
            yield lang, category, day, count, volume, _ratio(
                count, volume
            ), rolling_share


def _group_by_author(rows):
    rows_with_author = [row for row in rows if row["user_id"] is not None]
    return _grouped(rows_with_author, lambda row: row["user_id"])


@answer
def author_weighted_share(folder):
    for lang, rows in _group_by_language(get_distinct_matched_posts(folder)):
        author_stats = [
            (_count_mentions(posts), _count_exploded_rows(posts))
            for posts in _group_by_author(rows).values()
        ]
        for category in {
            category for mentions, _ in author_stats for category in mentions
        }:
            counts = [mentions[category] for mentions, _ in author_stats]
            mean_share = sum(
                mentions[category] / volume for mentions, volume in author_stats
            ) / len(author_stats)
            top_author_share = max(counts) / sum(counts)
            yield lang, category, len(author_stats), sum(
                map(bool, counts)
            ), mean_share, top_author_share


@answer
def author_drink_profiles(folder):
    for author, rows in _group_by_author(
        _filter_lexicon_languages(folder, get_distinct_matched_posts(folder))
    ).items():
        if mentions := _count_mentions(rows):
            lang = _mode(Counter(row["lang"] for row in rows))
            counts = (
                len(rows),
                sum(bool(row["mentions"]) for row in rows),
                mentions.total(),
            )
            top_category = _mode(mentions)
            yield author, lang, *counts, len(mentions), top_category, mentions[
                top_category
            ] / mentions.total()


@answer
def drink_switching(folder):
    single_category_posts = [
        row
        for row in get_distinct_matched_posts(folder)
        if row["time"] and len(_get_categories(row)) == 1
    ]
    authors_by_transition = defaultdict(list)
    for author, rows in _group_by_author(single_category_posts).items():
        rows.sort(key=lambda row: (row["time"], row["post_id"]))
        for transition in pairwise(row["mentions"][0][0] for row in rows):
            authors_by_transition[transition].append(author)
    for (source, target), authors in authors_by_transition.items():
        total = sum(
            len(author_ids)
            for transition, author_ids in authors_by_transition.items()
            if transition[0] == source
        )
        yield source, target, len(authors), len(set(authors)), len(authors) / total


@answer
def category_hashtags(folder):
    hashtag_users = defaultdict(lambda: defaultdict(list))
    for row in get_distinct_matched_posts(folder):
        tags = {tag.lower() for tag in row["hashtags"] or () if tag}
        for category, tag in product(_get_categories(row), tags):
            hashtag_users[row["lang"], category][tag].append(row["user_id"])
    for group_key, tags in hashtag_users.items():
        ranked = sorted(
            (-len(set(users) - {None}), -len(users), tag) for tag, users in tags.items()
        )
        for rank, (neg_author_count, neg_post_count, tag) in enumerate(ranked[:5], 1):
            yield *group_key, tag, -neg_author_count, -neg_post_count, rank


@answer
def reply_thread_mentions(folder):
    posts_by_id = {row["post_id"]: row for row in get_distinct_matched_posts(folder)}
    replies = _grouped(posts_by_id.values(), lambda row: row["reply_to_id"])
    for root in (
        row for row in posts_by_id.values() if row["reply_to_id"] not in posts_by_id
    ):
        levels = [[root]]
        while children := [
            reply for row in levels[-1] for reply in replies[row["post_id"]]
        ]:
            levels.append(children)
        thread = [row for level in levels for row in level]
        if len(thread) > 1 and (mentions := _count_mentions(thread).total()):
            yield root["post_id"], len(thread), len(
                _group_by_author(thread)
            ), mentions, len(levels) - 1
