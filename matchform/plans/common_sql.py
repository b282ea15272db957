"""DuckDB SQL builders that take a table name or parenthesized subquery and return a subquery."""

FORM_METRICS = [
    "gf_avg",
    "ga_avg",
    "gd_avg",
    "pts_avg",
    "win_rate",
    "gf_cumu",
    "ga_cumu",
    "pts_cumu",
]
FORM_COLUMNS = [f"{side}_{name}" for side in ("home", "away") for name in FORM_METRICS]
MODEL_INPUTS = [*FORM_COLUMNS, "home_code", "away_code"]
MATCH_COLUMNS = "match_day, home_team, away_team"
MATCH_KEY = "strftime(match_day, '%Y-%m-%d') || '|' || home_team || '|' || away_team"
LINE_ORDER = "match_day, line_id, side DESC"
TARGET = "CASE ftr WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END"
OUTCOME = "CASE WHEN fthg > ftag THEN 'H' WHEN fthg = ftag THEN 'D' WHEN fthg < ftag THEN 'A' END"
PREDICTED_CLASS = "CASE greatest(prob_h, prob_d, prob_a) WHEN prob_h THEN 0 WHEN prob_d THEN 1 ELSE 2 END"
PREDICTED_RESULT = f"['H', 'D', 'A'][1 + {PREDICTED_CLASS}]"
IS_VALID_MESSAGE = """coalesce(match_day IS NOT NULL AND home_team <> away_team
    AND (kind = 'void' OR kind = 'result' AND fthg >= 0 AND ftag >= 0), false)"""


def format_each(template: str, values) -> str:
    """Format ``template`` with each value and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def with_match_day(source: str) -> str:
    """Add a ``match_day`` column parsed from ``match_date``."""
    return f"""(
        SELECT * EXCLUDE (parsed),
               CASE WHEN year(parsed) BETWEEN 1678 AND 2261 THEN parsed::DATE END AS match_day
        FROM (
            SELECT *, CASE
                WHEN match_date SIMILAR TO '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}'
                    THEN try_strptime(match_date, '%d/%m/%Y')
                WHEN match_date SIMILAR TO '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{2}}'
                    THEN try_strptime(match_date, '%d/%m/%y')
                WHEN match_date SIMILAR TO '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?'
                    THEN try_strptime(match_date, '%Y-%m-%d') END AS parsed
            FROM {source}))"""


def filter_dated(source: str) -> str:
    """Add ``match_day`` and keep only rows with a valid date."""
    return f"(SELECT * FROM {with_match_day(source)} WHERE match_day IS NOT NULL)"


def results(source: str) -> str:
    """Select the latest complete record for each match."""
    return f"""(
        SELECT *, {OUTCOME} AS outcome, count(*) OVER (PARTITION BY {MATCH_COLUMNS}) AS versions
        FROM {filter_dated(source)}
        WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {MATCH_COLUMNS}))"""


def team_rows(matches: str) -> str:
    """Unpivot ``matches`` to one row per side, dropping null teams."""
    return f"""(
        WITH played AS (FROM {matches})
        SELECT *, goals_for::BIGINT - goals_against AS goal_diff,
               CASE WHEN goal_diff > 0 THEN 3 WHEN goal_diff < 0 THEN 0 ELSE 1 END AS points,
               (points = 3)::INT AS win
        FROM (SELECT *, 'home' AS side, home_team AS team, away_team AS opponent,
                     fthg AS goals_for, ftag AS goals_against FROM played
              UNION ALL SELECT *, 'away', away_team, home_team, ftag, fthg FROM played)
        WHERE team IS NOT NULL)"""


def team_form(
    matches: str, order: str = LINE_ORDER, skip: int = 1, window: int = 5
) -> str:
    """Add form metrics to :func:`team_rows`, over windows ending ``skip`` rows before each row."""

    def cumulative_avg(column: str) -> str:
        return f"CASE WHEN lag({column}, {skip}) OVER t IS NOT NULL THEN avg({column}) OVER ever END"

    return f"""(
        SELECT *, row_number() OVER t AS match_no,
               avg(goals_for) OVER lately AS gf_avg, avg(goals_against) OVER lately AS ga_avg,
               avg(goal_diff) OVER lately AS gd_avg, avg(points) OVER lately AS pts_avg,
               avg(win) OVER lately AS win_rate, {cumulative_avg("goals_for")} AS gf_cumu,
               {cumulative_avg("goals_against")} AS ga_cumu, {cumulative_avg("points")} AS pts_cumu
        FROM {team_rows(matches)}
        WINDOW t AS (PARTITION BY team ORDER BY {order}),
               lately AS (t ROWS BETWEEN {window - 1 + skip} PRECEDING AND {skip} PRECEDING),
               ever AS (t ROWS BETWEEN UNBOUNDED PRECEDING AND {skip} PRECEDING))"""


SIDE_FORM_COLUMNS = f"{format_each('h.{0} AS home_{0}', FORM_METRICS)}, {format_each('a.{0} AS away_{0}', FORM_METRICS)}"


def with_features(matches: str, key: str = "line_id", order: str = LINE_ORDER) -> str:
    """Add home and away form features to ``matches``; ``key`` must uniquely identify each row."""
    return f"""(
        WITH keyed AS (SELECT *, row({key}) AS row_key FROM {matches}),
             form AS {team_form("keyed", order)}
        SELECT m.*, {SIDE_FORM_COLUMNS}
        FROM keyed m
        LEFT JOIN (FROM form WHERE side = 'home') h ON h.row_key = m.row_key
        LEFT JOIN (FROM form WHERE side = 'away') a ON a.row_key = m.row_key)"""


def encode_features(features: str, team_lookup: str = "model_teams") -> str:
    """Add team codes and the ``inputs`` feature vector, dropping rows with unknown teams."""
    return f"""(
        SELECT f.*, h.team_code AS home_code, a.team_code AS away_code,
               [{format_each("{0}", MODEL_INPUTS)}]::DOUBLE[] AS inputs
        FROM {features} f
        JOIN {team_lookup} h ON h.team = f.home_team JOIN {team_lookup} a ON a.team = f.away_team)"""


def predict_leaves(source: str) -> str:
    """Traverse the saved trees with ``inputs`` and select the ``leaf`` per ``row_no`` and tree."""
    traversal = (
        f"(SELECT row_no, inputs, tree_id, 0 AS place FROM {source}, model_trees)"
    )
    for _ in range(6):
        traversal = f"""(
            SELECT row_no, inputs, tree_id, CASE
                WHEN leaf IS NOT NULL THEN place WHEN inputs[feature + 1] IS NULL THEN if_null
                WHEN inputs[feature + 1] < threshold THEN if_less ELSE if_not_less END AS place
            FROM {traversal} JOIN tree_nodes USING (tree_id, place))"""
    return f"""(
        WITH tree_nodes AS (
            SELECT tree_id, round_no, class_code, generate_subscripts(nodes, 1) - 1 AS place,
                   unnest(nodes, recursive := true)
            FROM model_trees)
        SELECT row_no, round_no, class_code, leaf
        FROM {traversal} JOIN tree_nodes USING (tree_id, place))"""


MARGINS = format_each("sum(leaf) FILTER (class_code = {0}) AS m{0}", range(3))
SOFTMAX = ", ".join(
    f"exp(m{class_code}) / (exp(m0) + exp(m1) + exp(m2)) AS prob_{outcome}"
    for class_code, outcome in enumerate("hda")
)
LOG_LOSS = "avg(-ln(greatest([prob_h, prob_d, prob_a][target + 1], 1e-15)))"


def score_rows(source: str) -> str:
    """Add the saved model's class probabilities to rows from :func:`encode_features`."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source})
        SELECT numbered.* EXCLUDE (row_no), {SOFTMAX}
        FROM numbered
        JOIN (SELECT row_no, {MARGINS} FROM {predict_leaves("numbered")} GROUP BY ALL) USING (row_no))"""


HISTORY = filter_dated("match_history")
RESULTS = results("match_history")
LATEST_MESSAGES = f"""(
    SELECT *, count(DISTINCT message_id) OVER (PARTITION BY {MATCH_COLUMNS}) AS messages
    FROM {with_match_day("result_feed")} WHERE {IS_VALID_MESSAGE}
    QUALIFY row_number() OVER (PARTITION BY {MATCH_COLUMNS} ORDER BY sent_at DESC, message_id DESC) = 1)"""
