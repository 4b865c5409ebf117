"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the record tables registered as
views under their own names; the tests compare the Spark jobs with them. The
shared pieces below spell out the cleaning rules once: Unicode white-space
stripping, current student rows and the undergraduate cohort.
"""

from __future__ import annotations

from dropscope.functions.text import UNICODE_WHITESPACE

# The white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE) + ")"
NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?'"
INTEGER = "'[+-]?[0-9]+'"


def _int(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}, {WS}), {INTEGER}) "
            f"THEN TRY_CAST(trim({expr}, {WS}) AS INTEGER) END")


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}, {WS}), {NUMBER}) "
            f"THEN CAST(trim({expr}, {WS}) AS DOUBLE) END")


DROPOUT = ("CASE WHEN contains(upper(status), 'CANCELADO') "
           "OR contains(upper(status), 'DESISTENCIA') THEN 1 ELSE 0 END")

CURRENT_ROWS = f"""
keyed AS (
  SELECT lower(trim(id_discente, {WS})) AS k, * EXCLUDE (id_discente) FROM student_records
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY k
      ORDER BY extracted_at DESC, src_file DESC, src_line DESC) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1
),
cohort AS (
  SELECT * FROM cur WHERE upper(trim(nivel_ensino, {WS})) = 'GRADUAÇÃO'
)"""

STUDENT_COHORT_SQL = f"""
WITH {CURRENT_ROWS}
SELECT k AS id_discente, status, sexo, raca, ano_nascimento, ano_ingresso,
       periodo_ingresso, cotista, id_curso
FROM cohort
"""

DROPOUT_LABEL_SQL = f"""
WITH {CURRENT_ROWS}
SELECT k AS id_discente, status, CAST({DROPOUT} AS INTEGER) AS aluno_evadio FROM cohort
"""

DROPOUT_RATE_BY_COURSE_SQL = f"""
WITH {CURRENT_ROWS},
per AS (
  SELECT id_curso, count(*) AS students, CAST(sum({DROPOUT}) AS BIGINT) AS dropouts
  FROM cohort GROUP BY id_curso
)
SELECT per.id_curso, c.course_name, students, dropouts,
       CAST(dropouts AS DOUBLE) / students AS rate
FROM per LEFT JOIN courses c ON per.id_curso = c.course_id
"""

HEAVY_HITTER_SECTIONS_SQL = """
WITH counts AS (SELECT id_turma, count(*) AS rows FROM enrolment_rows GROUP BY id_turma),
total AS (SELECT sum(rows) AS all_rows FROM counts)
SELECT id_turma, rows, CAST(rows AS DOUBLE) / all_rows AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT id_turma, rows, row_number() OVER (ORDER BY rows DESC, id_turma) AS rank
      FROM counts WHERE id_turma IS NOT NULL), total
WHERE rank <= 10
"""

GRADE_TEXT_AUDIT_SQL = f"""
SELECT 'media_final' AS "column", media_final AS value, count(*) AS rows
FROM enrolment_rows
WHERE media_final IS NOT NULL AND {_num("replace(media_final, ',', '.')")} IS NULL
GROUP BY media_final
UNION ALL
SELECT 'numero_total_faltas', numero_total_faltas, count(*)
FROM enrolment_rows
WHERE numero_total_faltas IS NOT NULL AND {_num("numero_total_faltas")} IS NULL
GROUP BY numero_total_faltas
"""

SECTION_CAPACITY_USE_SQL = f"""
WITH per AS (
  SELECT id_turma, count(DISTINCT lower(trim(discente, {WS}))) AS students
  FROM enrolment_rows WHERE id_turma IS NOT NULL GROUP BY id_turma
)
SELECT s.id_turma, s.capacidade, coalesce(per.students, 0) AS students,
       CASE WHEN s.capacidade IS NOT NULL AND s.capacidade <> 0
            THEN CAST(coalesce(per.students, 0) AS DOUBLE) / s.capacidade END AS utilisation,
       CASE WHEN s.capacidade IS NOT NULL
            THEN coalesce(per.students, 0) > s.capacidade END AS over_capacity
FROM sections s LEFT JOIN per USING (id_turma)
"""

_CATEGORY = """CASE
    WHEN contains(u, 'APROVADO') OR contains(u, 'DISPENSADO') THEN 'aprovada'
    WHEN contains(u, 'REPROVADO') THEN 'reprovada'
    WHEN contains(u, 'TRANCADO') OR contains(u, 'CANCELADO') OR contains(u, 'DESISTENCIA')
      THEN 'trancada'
    WHEN contains(u, 'INDEFERIDO') THEN 'indeferido'
    ELSE 'outros' END"""

_FLAGS = ",\n    ".join(
    f"max(CASE WHEN cat = '{c}' THEN 1 ELSE 0 END) AS is_{c}"
    for c in ("aprovada", "indeferido", "outros", "reprovada", "trancada"))
_PIVOTS = ",\n    ".join(
    f"CAST(sum(CASE WHEN id_turma IS NOT NULL THEN is_{c} ELSE 0 END) AS BIGINT) "
    f"AS disciplina_{c}"
    for c in ("aprovada", "indeferido", "outros", "reprovada", "trancada"))

TRAINING_TABLE_SQL = f"""
WITH {CURRENT_ROWS},
enr AS (
  SELECT DISTINCT lower(trim(discente, {WS})) AS k, id_turma, descricao, media_final,
         numero_total_faltas, reposicao, src_file, src_line
  FROM enrolment_rows
),
typed AS (
  SELECT k, id_turma, {_CATEGORY} AS cat,
    {_num("replace(media_final, ',', '.')")} AS grade,
    {_num("numero_total_faltas")} AS faltas,
    CASE WHEN reposicao = 'True' THEN 1 ELSE 0 END AS rep, src_file, src_line
  FROM (SELECT *, upper(trim(descricao, {WS})) AS u FROM enr)
  WHERE k IN (SELECT k FROM cohort)
),
per_section AS (
  SELECT k, id_turma,
    {_FLAGS},
    sum(CAST(grade AS DECIMAL(38, 12))) AS gs, count(grade) AS gn,
    first(faltas ORDER BY src_file, src_line) FILTER (WHERE faltas IS NOT NULL) AS fa,
    sum(rep) AS reps
  FROM typed GROUP BY k, id_turma
),
per_student AS (
  SELECT k, count(id_turma) AS disciplinas_cursadas,
    {_PIVOTS},
    CAST(CAST(sum(gs) / sum(gn) AS DECIMAL(38, 12)) AS DOUBLE) AS mean_grade,
    sum(CASE WHEN id_turma IS NOT NULL THEN fa END) AS faltas,
    CAST(sum(reps) AS BIGINT) AS total_reposicoes
  FROM per_section GROUP BY k
),
st AS (
  SELECT DISTINCT lower(trim(id_discente, {WS})) AS k, ano_alteracao_situacao AS a,
         periodo_alteracao_situacao AS p, src_file, src_line
  FROM status_changes
),
periods AS (
  SELECT k, count(DISTINCT coalesce(trim(a, {WS}), 'nan') || '.' || coalesce(trim(p, {WS}), 'nan'))
         AS semestres_cursados
  FROM st WHERE k IN (SELECT k FROM cohort) GROUP BY k
),
features AS (
  SELECT c.k AS id_discente, c.sexo, c.raca,
    {_int("c.ano_nascimento")} AS ano_nascimento,
    {_int("c.ano_ingresso")} AS ano_ingresso,
    {_int("c.periodo_ingresso")} AS periodo_ingresso,
    CASE WHEN lower(trim(c.cotista, {WS})) = 't' THEN 1 ELSE 0 END AS cotista,
    2025 - {_int("c.ano_nascimento")} AS idade,
    coalesce(e.disciplinas_cursadas, 0) AS disciplinas_cursadas,
    e.disciplina_aprovada, e.disciplina_indeferido, e.disciplina_outros,
    e.disciplina_reprovada, e.disciplina_trancada,
    round_even(coalesce(e.mean_grade, 0.0) * 100, 0) / 100 AS media_final_geral,
    round_even(coalesce(e.faltas, 0.0) * 100, 0) / 100 AS total_faltas,
    coalesce(e.total_reposicoes, 0) AS total_reposicoes,
    coalesce(p.semestres_cursados, 0) AS semestres_cursados,
    CAST(CASE WHEN contains(upper(c.status), 'CANCELADO')
              OR contains(upper(c.status), 'DESISTENCIA') THEN 1 ELSE 0 END AS INTEGER)
      AS aluno_evadio
  FROM cohort c LEFT JOIN per_student e ON c.k = e.k LEFT JOIN periods p ON c.k = p.k
)
SELECT * FROM features
WHERE ano_ingresso >= 2010 AND sexo IN ('M', 'F')
  AND ano_nascimento IS NOT NULL AND periodo_ingresso IS NOT NULL AND idade IS NOT NULL
  AND raca IS NOT NULL AND disciplina_aprovada IS NOT NULL
"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction))
SELECT g.label, g.prediction, count(t.aluno_evadio) AS n
FROM grid g LEFT JOIN training t
  ON t.aluno_evadio = g.label
 AND CASE WHEN t.disciplina_reprovada > t.disciplina_aprovada THEN 1 ELSE 0 END = g.prediction
GROUP BY g.label, g.prediction
"""

CURRENT_STUDENTS_SQL = f"""
WITH keyed AS (
  SELECT DISTINCT lower(trim(id_discente, {WS})) AS k, * EXCLUDE (id_discente)
  FROM student_records
),
extracts AS (SELECT k, count(DISTINCT extracted_at) AS n_extracts FROM keyed GROUP BY k),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY k
      ORDER BY extracted_at DESC, src_file DESC, src_line DESC) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1
)
SELECT l.k AS id_discente, l.* EXCLUDE (k), x.n_extracts
FROM latest l JOIN extracts x USING (k)
"""

ORPHAN_ENROLMENTS_BY_FILE_SQL = f"""
WITH known AS (
  SELECT DISTINCT lower(trim(id_discente, {WS})) AS k FROM student_records
  WHERE id_discente IS NOT NULL
),
rows AS (
  SELECT src_file, lower(trim(discente, {WS})) AS k,
         discente IS NULL OR trim(discente, {WS}) = '' AS null_key
  FROM enrolment_rows
),
flagged AS (
  SELECT r.src_file, r.k, r.null_key,
         NOT r.null_key AND known.k IS NULL AS orphan
  FROM rows r LEFT JOIN known ON r.k = known.k
)
SELECT src_file, count(*) AS total_rows,
       count(*) FILTER (WHERE null_key) AS null_key_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE orphan) AS orphan_keys
FROM flagged GROUP BY src_file
"""

# Distinct enrolment rows of every student, typed as the cohort enrolments are.
ALL_ENROLMENTS = f"""
enr AS (
  SELECT *, lower(trim(discente, {WS})) AS k, upper(trim(descricao, {WS})) AS u
  FROM (SELECT DISTINCT * FROM enrolment_rows)
),
typed AS (
  SELECT k, id_turma, descricao, {_CATEGORY} AS categoria,
    {_num("replace(media_final, ',', '.')")} AS media_final,
    {_num("numero_total_faltas")} AS numero_total_faltas,
    CASE WHEN reposicao = 'True' THEN 1 ELSE 0 END AS reposicao,
    ano, periodo, src_file, src_line
  FROM enr
)"""

COHORT_ENROLMENTS_SQL = f"""
WITH {CURRENT_ROWS}, {ALL_ENROLMENTS}
SELECT k AS id_discente, id_turma, descricao, categoria, media_final,
       numero_total_faltas, CAST(reposicao AS INTEGER) AS reposicao, src_file, src_line
FROM typed WHERE k IN (SELECT k FROM cohort)
"""

OUTCOME_CATEGORY_COUNTS_SQL = f"""
WITH {ALL_ENROLMENTS}
SELECT trim(ano, {WS}) AS ano, trim(periodo, {WS}) AS periodo, categoria,
       count(*) AS rows, count(DISTINCT id_turma) AS sections, count(DISTINCT k) AS students
FROM typed GROUP BY ALL
"""

ABSENCE_BY_OUTCOME_SQL = f"""
WITH {ALL_ENROLMENTS}
SELECT categoria, count(*) AS rows, count(numero_total_faltas) AS with_absences,
       avg(numero_total_faltas) AS mean_absences, max(numero_total_faltas) AS max_absences
FROM typed GROUP BY categoria
"""

SECTION_OUTCOME_STATS_SQL = f"""
WITH {ALL_ENROLMENTS},
per AS (
  SELECT id_turma, count(*) AS rows, count(DISTINCT k) AS students,
         count(*) FILTER (WHERE categoria = 'aprovada') AS aprovada,
         count(*) FILTER (WHERE categoria = 'reprovada') AS reprovada,
         count(*) FILTER (WHERE categoria = 'trancada') AS trancada,
         avg(media_final) AS mean_grade
  FROM typed WHERE id_turma IS NOT NULL GROUP BY id_turma
)
SELECT per.id_turma, s.codigo_componente, rows, students, aprovada, reprovada, trancada,
       mean_grade,
       CASE WHEN aprovada + reprovada > 0
            THEN CAST(reprovada AS DOUBLE) / (aprovada + reprovada) END AS fail_rate
FROM per LEFT JOIN sections s USING (id_turma)
"""

COMPONENT_FAILURE_TOP20_SQL = f"""
WITH {ALL_ENROLMENTS},
per AS (
  SELECT s.codigo_componente,
         count(DISTINCT t.k) FILTER (WHERE t.categoria IN ('aprovada', 'reprovada')) AS students,
         count(*) FILTER (WHERE t.categoria IN ('aprovada', 'reprovada')) AS graded,
         count(*) FILTER (WHERE t.categoria = 'reprovada') AS failed
  FROM typed t JOIN sections s ON t.id_turma = s.id_turma
  GROUP BY s.codigo_componente
),
ranked AS (
  SELECT codigo_componente, students, graded, CAST(failed AS DOUBLE) / graded AS fail_rate,
         CAST(row_number() OVER (ORDER BY CAST(failed AS DOUBLE) / graded DESC,
                                 codigo_componente) AS INTEGER) AS rank
  FROM per WHERE students >= 30
)
SELECT * FROM ranked WHERE rank <= 20
"""

ENROLMENT_QUARANTINE_SQL = f"""
WITH known AS (
  SELECT DISTINCT lower(trim(id_discente, {WS})) AS k FROM student_records
  WHERE id_discente IS NOT NULL
),
checked AS (
  SELECT e.src_file, e.src_line, e.discente,
    CASE
      WHEN e.discente IS NULL OR trim(e.discente, {WS}) = '' THEN 'null_student'
      WHEN known.k IS NULL THEN 'unknown_student'
      WHEN e.id_turma IS NULL THEN 'null_section'
      WHEN e.media_final IS NOT NULL AND trim(e.media_final, {WS}) <> ''
           AND {_num("replace(e.media_final, ',', '.')")} IS NULL THEN 'bad_grade'
      WHEN e.numero_total_faltas IS NOT NULL AND {_num("e.numero_total_faltas")} IS NULL
        THEN 'bad_absences'
    END AS reason
  FROM enrolment_rows e LEFT JOIN known ON lower(trim(e.discente, {WS})) = known.k
)
SELECT src_file, src_line, discente, reason, count(*) AS n
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

KEY_SPELLING_VARIANTS_SQL = f"""
WITH raw AS (
  SELECT id_discente AS r, 's' AS t FROM student_records
  UNION ALL SELECT discente, 'e' FROM enrolment_rows
  UNION ALL SELECT id_discente, 'c' FROM status_changes
)
SELECT lower(trim(r, {WS})) AS id_discente, count(DISTINCT r) AS spellings,
       bool_or(t = 's') AS in_students, bool_or(t = 'e') AS in_enrolments,
       bool_or(t = 'c') AS in_status
FROM raw WHERE r IS NOT NULL GROUP BY 1 HAVING count(DISTINCT r) > 1
"""

COURSE_INTAKE_VS_SEATS_SQL = f"""
WITH {CURRENT_ROWS},
per AS (
  SELECT id_curso, {_int("ano_ingresso")} AS ano_ingresso, count(*) AS admitted
  FROM cohort WHERE id_curso IS NOT NULL AND {_int("ano_ingresso")} IS NOT NULL
  GROUP BY ALL
)
SELECT per.id_curso AS course_id, per.ano_ingresso, c.course_name, c.vagas, per.admitted,
       CASE WHEN c.vagas <> 0 THEN CAST(per.admitted AS DOUBLE) / c.vagas END AS fill_rate
FROM per LEFT JOIN courses c ON per.id_curso = c.course_id
"""

DROPOUT_RATE_BY_ADMISSION_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL})
SELECT ano_ingresso, periodo_ingresso, count(*) AS students,
       CAST(sum(aluno_evadio) AS BIGINT) AS dropouts,
       CAST(sum(aluno_evadio) AS DOUBLE) / count(*) AS rate
FROM training GROUP BY ALL
"""


def _fold(expr: str) -> str:
    """Stripped, upper-cased, accents removed and other non-ASCII dropped."""
    return (f"regexp_replace(strip_accents(upper(trim({expr}, {WS}))), "
            f"'[^\\x00-\\x7F]', '', 'g')")


def _change_date(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return f"""CASE
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({t},
                             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')
        THEN CAST(try_strptime(left({t}, 19), '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE)
    END"""


STATUS_DATE_PARSE_SQL = f"""
SELECT src_file, src_line, lower(trim(id_discente, {WS})) AS id_discente,
       {_fold("situacao")} AS situacao_norm,
       {_int("ano_alteracao_situacao")} AS change_year,
       {_int("periodo_alteracao_situacao")} AS change_term,
       {_change_date("data_alteracao_situacao")} AS change_date, recorded_at
FROM (SELECT DISTINCT * FROM status_changes)
"""

# Distinct status changes of cohort students, folded and dated.
COHORT_STATUS = f"""
hist AS (
  SELECT lower(trim(id_discente, {WS})) AS k, {_fold("situacao")} AS situacao,
         coalesce(trim(ano_alteracao_situacao, {WS}), 'nan') || '.'
           || coalesce(trim(periodo_alteracao_situacao, {WS}), 'nan') AS semestre,
         ano_alteracao_situacao AS ano, periodo_alteracao_situacao AS periodo,
         data_alteracao_situacao, {_change_date("data_alteracao_situacao")} AS change_date,
         recorded_at, src_file, src_line
  FROM (SELECT DISTINCT * FROM status_changes)
  WHERE lower(trim(id_discente, {WS})) IN (SELECT k FROM cohort)
)"""

COHORT_STATUS_HISTORY_SQL = f"""
WITH {CURRENT_ROWS}, {COHORT_STATUS}
SELECT k AS id_discente, situacao, semestre, data_alteracao_situacao, recorded_at,
       src_file, src_line
FROM hist
"""

LATEST_STATUS = f"""
latest AS (
  SELECT k, situacao, change_date, n_changes FROM (
    SELECT *, count(*) OVER (PARTITION BY k) AS n_changes,
           row_number() OVER (PARTITION BY k ORDER BY change_date IS NULL DESC,
             change_date DESC, recorded_at DESC, src_file DESC, src_line DESC) AS rn
    FROM hist) WHERE rn = 1
)"""

LATEST_STATUS_PER_STUDENT_SQL = f"""
WITH {CURRENT_ROWS}, {COHORT_STATUS}, {LATEST_STATUS}
SELECT k AS id_discente, situacao, change_date, n_changes FROM latest
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {CURRENT_ROWS}, {COHORT_STATUS},
steps AS (
  SELECT k, lag(situacao) OVER w AS from_status, situacao AS to_status,
         row_number() OVER w AS pos
  FROM hist
  WINDOW w AS (PARTITION BY k ORDER BY change_date NULLS LAST, recorded_at, src_file, src_line)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT k) AS students
FROM steps WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
"""

STATUS_HISTORY_GAPS_SQL = f"""
WITH {CURRENT_ROWS}, {COHORT_STATUS},
idx AS (
  SELECT k, {_int("ano")} * 2 + {_int("periodo")} - 1 AS i FROM hist
  WHERE {_int("ano")} IS NOT NULL AND {_int("periodo")} IS NOT NULL
),
per AS (
  SELECT k, min(i) AS first_index, max(i) AS last_index, count(DISTINCT i) AS present
  FROM idx GROUP BY k
)
SELECT k AS id_discente, first_index, last_index, present,
       last_index - first_index + 1 - present AS missing
FROM per WHERE last_index - first_index + 1 - present > 0
"""

STATUS_DISAGREEMENT_SQL = f"""
WITH {CURRENT_ROWS}, {COHORT_STATUS}, {LATEST_STATUS},
both_sides AS (
  SELECT c.k, c.status, l.situacao AS latest_situacao,
         coalesce(contains(upper(c.status), 'CANCELADO')
                  OR contains(upper(c.status), 'DESISTENCIA'), false) AS record_dropout,
         coalesce(contains(l.situacao, 'CANCELADO')
                  OR contains(l.situacao, 'DESISTENCIA'), false) AS history_dropout
  FROM cohort c JOIN latest l ON c.k = l.k
)
SELECT k AS id_discente, status, latest_situacao, record_dropout, history_dropout
FROM both_sides WHERE record_dropout <> history_dropout
"""

STATUS_ROWS = f"""
parsed AS (
  SELECT src_file, src_line, lower(trim(id_discente, {WS})) AS k,
         {_fold("situacao")} AS situacao_norm,
         {_change_date("data_alteracao_situacao")} AS change_date, recorded_at
  FROM (SELECT DISTINCT * FROM status_changes)
)"""

SUSPENSION_PERIODS_SQL = f"""
WITH {STATUS_ROWS},
ordered AS (
  SELECT *, coalesce(situacao_norm = 'TRANCADO', false) AS tr,
         row_number() OVER (PARTITION BY k
           ORDER BY change_date, recorded_at, src_file, src_line) AS rn
  FROM parsed WHERE k IS NOT NULL AND change_date IS NOT NULL
),
islands AS (
  SELECT *, rn - row_number() OVER (PARTITION BY k, tr ORDER BY rn) AS grp FROM ordered
),
periods AS (
  SELECT k, grp, min(rn) AS first_rn, max(rn) AS last_rn, count(*) AS changes
  FROM islands WHERE tr GROUP BY k, grp
)
SELECT p.k AS id_discente, s.src_file AS start_src_file, s.src_line AS start_src_line,
       s.change_date AS start_date, e.change_date AS end_date,
       CAST(e.change_date - s.change_date AS INTEGER) AS days, p.changes
FROM periods p
JOIN ordered s ON s.k = p.k AND s.rn = p.first_rn
LEFT JOIN ordered e ON e.k = p.k AND e.rn = p.last_rn + 1
"""

STATUS_VOCABULARY_SQL = f"""
WITH raw AS (
  SELECT 'student_records' AS source, status AS r FROM student_records
  UNION ALL SELECT 'status_changes', situacao FROM status_changes
)
SELECT source, {_fold("r")} AS folded, count(*) AS rows, count(DISTINCT r) AS raw_variants,
       coalesce(bool_or(contains(upper(r), 'CANCELADO') OR contains(upper(r), 'DESISTENCIA')),
                false) AS label_dropout,
       coalesce(bool_or(contains({_fold("r")}, 'CANCELADO')
                        OR contains({_fold("r")}, 'DESISTENCIA')), false) AS folded_dropout
FROM raw GROUP BY ALL
"""

TIME_TO_DROPOUT_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}), {CURRENT_ROWS}, {COHORT_STATUS},
drops AS (
  SELECT k, {_int("ano")} AS y, {_int("periodo")} AS t,
         {_int("ano")} * 2 + {_int("periodo")} - 1 AS i
  FROM hist
  WHERE (contains(situacao, 'CANCELADO') OR contains(situacao, 'DESISTENCIA'))
    AND {_int("ano")} IS NOT NULL AND {_int("periodo")} IS NOT NULL
),
first_drop AS (
  SELECT k, arg_min(y, i) AS y, arg_min(t, i) AS t, min(i) AS i FROM drops GROUP BY k
)
SELECT tr.id_discente, f.y AS first_dropout_year, f.t AS first_dropout_term,
       f.i - (tr.ano_ingresso * 2 + tr.periodo_ingresso - 1) AS terms_to_dropout
FROM training tr JOIN first_drop f ON tr.id_discente = f.k
WHERE tr.aluno_evadio = 1
"""

# Cohort enrolment rows with a readable term, and the term index.
COHORT_TERMS = f"""
terms AS (
  SELECT *, {_int("ano")} AS y, {_int("periodo")} AS p,
         {_int("ano")} * 2 + {_int("periodo")} - 1 AS ti
  FROM typed
  WHERE k IN (SELECT k FROM cohort)
    AND {_int("ano")} IS NOT NULL AND {_int("periodo")} IS NOT NULL
)"""

RETENTION_MATRIX_SQL = f"""
WITH {CURRENT_ROWS}, {ALL_ENROLMENTS}, {COHORT_TERMS},
admitted AS (
  SELECT k, {_int("ano_ingresso")} AS y,
         {_int("ano_ingresso")} * 2 + {_int("periodo_ingresso")} - 1 AS ai
  FROM cohort
  WHERE {_int("ano_ingresso")} IS NOT NULL AND {_int("periodo_ingresso")} IS NOT NULL
),
sizes AS (SELECT y, count(*) AS cohort_size FROM admitted GROUP BY y),
grid AS (SELECT y, CAST(k AS INTEGER) AS k FROM sizes, range(10) r(k)),
present AS (
  SELECT a.y, CAST(t.ti - a.ai AS INTEGER) AS k, count(DISTINCT a.k) AS enrolled
  FROM admitted a JOIN (SELECT DISTINCT k, ti FROM terms) t ON a.k = t.k
  WHERE t.ti - a.ai BETWEEN 0 AND 9 GROUP BY ALL
)
SELECT g.y AS ano_ingresso, g.k, s.cohort_size, coalesce(p.enrolled, 0) AS enrolled,
       CAST(coalesce(p.enrolled, 0) AS DOUBLE) / s.cohort_size AS share
FROM grid g JOIN sizes s USING (y) LEFT JOIN present p USING (y, k)
"""

STUDENT_TERM_HISTORY_SQL = f"""
WITH {CURRENT_ROWS}, {ALL_ENROLMENTS}, {COHORT_TERMS},
per AS (
  SELECT k, y, p, ti, count(DISTINCT id_turma) AS sections,
         count(*) FILTER (WHERE categoria = 'aprovada') AS passed,
         count(*) FILTER (WHERE categoria = 'reprovada') AS failed,
         sum(media_final) AS gs, count(media_final) AS gn
  FROM terms GROUP BY k, y, p, ti
)
SELECT k AS id_discente, y AS ano, p AS periodo, sections, passed, failed,
       CASE WHEN gn > 0 THEN gs / gn END AS term_mean,
       CAST(sum(passed) OVER w AS BIGINT) AS cum_passed,
       CASE WHEN sum(gn) OVER w > 0 THEN sum(gs) OVER w / sum(gn) OVER w END AS cum_mean
FROM per
WINDOW w AS (PARTITION BY k ORDER BY ti ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LONGEST_FAILURE_STREAK_SQL = f"""
WITH {CURRENT_ROWS}, {ALL_ENROLMENTS}, {COHORT_TERMS},
per_term AS (
  SELECT k, ti, any_value(y * 10 + p) AS code, bool_or(categoria = 'reprovada') AS failing
  FROM terms GROUP BY k, ti
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY ti)
            - row_number() OVER (PARTITION BY k, failing ORDER BY ti) AS grp
  FROM per_term
),
streaks AS (
  SELECT k, count(*) AS len, arg_min(code, ti) AS start, min(ti) AS first_ti
  FROM ordered WHERE failing GROUP BY k, grp
),
best AS (
  SELECT k, max(len) AS longest, arg_min(start, (-len, first_ti)) AS start
  FROM streaks GROUP BY k
)
SELECT t.k AS id_discente, count(*) AS terms, count(*) FILTER (WHERE failing) AS failing_terms,
       CAST(coalesce(any_value(b.longest), 0) AS INTEGER) AS longest_streak,
       CAST(any_value(b.start) AS INTEGER) AS streak_start
FROM per_term t LEFT JOIN best b ON t.k = b.k GROUP BY t.k
"""

RETAKE_PASS_RATE_SQL = f"""
WITH {CURRENT_ROWS}, {ALL_ENROLMENTS}, {COHORT_TERMS},
comp AS (
  SELECT t.k, s.codigo_componente AS c, t.ti, t.categoria
  FROM terms t JOIN sections s ON t.id_turma = s.id_turma
),
failed AS (
  SELECT k, c, min(ti) AS first_fail FROM comp WHERE categoria = 'reprovada' GROUP BY k, c
),
outcome AS (
  SELECT f.k, f.c, bool_or(p.k IS NOT NULL) AS later
  FROM failed f LEFT JOIN comp p
    ON p.k = f.k AND p.c = f.c AND p.categoria = 'aprovada' AND p.ti > f.first_fail
  GROUP BY f.k, f.c
)
SELECT c AS codigo_componente, count(*) AS failed_students,
       count(*) FILTER (WHERE later) AS later_passed,
       CAST(count(*) FILTER (WHERE later) AS DOUBLE) / count(*) AS pass_rate
FROM outcome GROUP BY c
"""

GRADE_HISTOGRAM_BY_COMPONENT_SQL = f"""
WITH {ALL_ENROLMENTS}
SELECT s.codigo_componente,
       CAST(least(greatest(floor(t.media_final), 0), 10) AS INTEGER) AS bin, count(*) AS n
FROM typed t JOIN sections s ON t.id_turma = s.id_turma
WHERE t.media_final IS NOT NULL
GROUP BY ALL
"""

TERM_OUTCOME_TREND_SQL = f"""
WITH {ALL_ENROLMENTS}
SELECT {_int("ano")} AS ano, {_int("periodo")} AS periodo, count(*) AS rows,
       CASE WHEN count(*) FILTER (WHERE categoria IN ('aprovada', 'reprovada')) > 0
            THEN CAST(count(*) FILTER (WHERE categoria = 'reprovada') AS DOUBLE)
                 / count(*) FILTER (WHERE categoria IN ('aprovada', 'reprovada')) END
         AS fail_rate,
       CAST(count(*) FILTER (WHERE categoria = 'trancada') AS DOUBLE) / count(*)
         AS withdraw_rate,
       avg(media_final) AS mean_grade,
       {_int("ano")} IN (2020, 2021) AS pandemic
FROM typed
WHERE {_int("ano")} IS NOT NULL AND {_int("periodo")} IS NOT NULL
GROUP BY ALL
"""

CO_ENROLLED_COMPONENT_PAIRS_SQL = f"""
WITH taken AS (
  SELECT DISTINCT lower(trim(e.discente, {WS})) AS k, trim(e.ano, {WS}) AS y,
         trim(e.periodo, {WS}) AS p, s.codigo_componente AS c
  FROM (SELECT DISTINCT * FROM enrolment_rows) e JOIN sections s ON e.id_turma = s.id_turma
  WHERE e.discente IS NOT NULL
),
pairs AS (
  SELECT a.c AS code_a, b.c AS code_b, count(*) AS together, count(DISTINCT a.k) AS students
  FROM taken a JOIN taken b
    ON a.k = b.k AND a.y IS NOT DISTINCT FROM b.y AND a.p IS NOT DISTINCT FROM b.p
   AND a.c < b.c
  GROUP BY ALL
)
SELECT * FROM pairs ORDER BY together DESC, code_a, code_b LIMIT 100
"""

COURSE_ROLLING_DROPOUTS_SQL = f"""
WITH {CURRENT_ROWS},
per AS (
  SELECT id_curso, {_int("ano_ingresso")} AS ano_ingresso,
         {_int("periodo_ingresso")} AS periodo_ingresso,
         {_int("ano_ingresso")} * 2 + {_int("periodo_ingresso")} - 1 AS ai,
         count(*) AS admitted, CAST(sum({DROPOUT}) AS BIGINT) AS dropouts
  FROM cohort
  WHERE id_curso IS NOT NULL AND {_int("ano_ingresso")} IS NOT NULL
    AND {_int("periodo_ingresso")} IS NOT NULL
  GROUP BY ALL
)
SELECT id_curso, ano_ingresso, periodo_ingresso, admitted, dropouts,
       CAST(sum(dropouts) OVER w AS BIGINT) AS rolling_dropouts,
       CAST(sum(admitted) OVER w AS BIGINT) AS rolling_admitted
FROM per
WINDOW w AS (PARTITION BY id_curso ORDER BY ai RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

DROPOUT_RATE_BY_DEMOGRAPHICS_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
sets AS (
  SELECT 'sexo' AS grouping, sexo, NULL AS raca, NULL AS cotista, aluno_evadio FROM training
  UNION ALL SELECT 'raca', NULL, raca, NULL, aluno_evadio FROM training
  UNION ALL SELECT 'cotista', NULL, NULL, cotista, aluno_evadio FROM training
  UNION ALL SELECT 'sexo,raca', sexo, raca, NULL, aluno_evadio FROM training
  UNION ALL SELECT 'total', NULL, NULL, NULL, aluno_evadio FROM training
)
SELECT grouping, sexo, raca, CAST(cotista AS INTEGER) AS cotista, count(*) AS students,
       CAST(sum(aluno_evadio) AS BIGINT) AS dropouts,
       CAST(sum(aluno_evadio) AS DOUBLE) / count(*) AS rate
FROM sets GROUP BY ALL
"""

STATUS_ARRIVAL_DELAY_SQL = f"""
WITH {STATUS_ROWS},
delays AS (
  SELECT year(change_date) AS change_year,
         CAST(CAST(timezone('UTC', recorded_at) AS DATE) - change_date AS INTEGER) AS d
  FROM parsed
)
SELECT CAST(change_year AS INTEGER) AS change_year, count(*) AS changes,
       CASE WHEN change_year IS NOT NULL THEN count(*) FILTER (WHERE d > 30) END AS late_30,
       CASE WHEN change_year IS NOT NULL THEN count(*) FILTER (WHERE d > 180) END AS late_180,
       max(d) AS max_delay, min(d) AS min_delay,
       CASE WHEN change_year IS NOT NULL THEN count(*) FILTER (WHERE d < 0) END AS early
FROM delays GROUP BY change_year
"""

LATE_STATUS_QUARANTINE_SQL = f"""
WITH rows AS (
  SELECT src_file, src_line, id_discente, data_alteracao_situacao, recorded_at,
         {_change_date("data_alteracao_situacao")} AS change_date
  FROM (SELECT DISTINCT * FROM status_changes)
),
timed AS (
  SELECT *, CAST(floor((epoch_us(recorded_at)
                        - epoch_us(CAST(change_date AS TIMESTAMP))) / 86400000000) AS INTEGER)
              AS delay_days,
         epoch_us(recorded_at) - epoch_us(CAST(change_date AS TIMESTAMP))
           > 180 * 86400000000 AS late
  FROM rows
)
SELECT src_file, src_line, id_discente, data_alteracao_situacao, recorded_at,
       CASE WHEN change_date IS NULL THEN 'no_date' ELSE 'late' END AS reason, delay_days
FROM timed WHERE change_date IS NULL OR late
"""

CUMULATIVE_DROPOUT_CURVE_SQL = f"""
WITH ttd AS ({TIME_TO_DROPOUT_SQL}),
training AS ({TRAINING_TABLE_SQL}),
sizes AS (SELECT ano_ingresso, count(*) AS students FROM training GROUP BY ALL),
grid AS (SELECT ano_ingresso, CAST(k AS INTEGER) AS k, students FROM sizes, range(12) r(k)),
dropped AS (
  SELECT g.ano_ingresso, g.k, count(*) AS n
  FROM grid g JOIN training t ON t.ano_ingresso = g.ano_ingresso
  JOIN ttd ON ttd.id_discente = t.id_discente
  WHERE ttd.terms_to_dropout <= g.k GROUP BY ALL
)
SELECT g.ano_ingresso, g.k, g.students, coalesce(d.n, 0) AS dropped_by_k,
       CAST(coalesce(d.n, 0) AS DOUBLE) / g.students AS share
FROM grid g LEFT JOIN dropped d USING (ano_ingresso, k)
"""

# Per normalised key and extract time, the row chosen as the current row is.
EXTRACT_ROWS = f"""
per_extract AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT lower(trim(id_discente, {WS})) AS k, *,
           row_number() OVER (PARTITION BY lower(trim(id_discente, {WS})), extracted_at
             ORDER BY src_file DESC, src_line DESC) AS rn
    FROM student_records WHERE id_discente IS NOT NULL) WHERE rn = 1
)"""

STUDENT_STATUS_VERSIONS_SQL = f"""
WITH {EXTRACT_ROWS},
marked AS (
  SELECT k, status, extracted_at,
         CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                   AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
  FROM per_extract WINDOW w AS (PARTITION BY k ORDER BY extracted_at)
),
versions AS (SELECT * FROM marked WHERE starts = 1)
SELECT k AS id_discente, status, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY k ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY k ORDER BY extracted_at) IS NULL AS is_current
FROM versions
"""

_TRACKED = ("status", "nivel_ensino", "sexo", "raca", "ano_nascimento", "ano_ingresso",
            "periodo_ingresso", "cotista", "id_curso", "curso")

STUDENT_EXTRACT_CHANGES_SQL = f"""
WITH {EXTRACT_ROWS},
texts AS (
  SELECT k, extracted_at, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _TRACKED)}
  FROM per_extract
),
paired AS (
  SELECT *, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _TRACKED)},
         row_number() OVER w AS pos
  FROM texts WINDOW w AS (PARTITION BY k ORDER BY extracted_at)
)
{" UNION ALL ".join(
    f"SELECT k AS id_discente, extracted_at, '{c}' AS column_name, old_{c} AS old_value, "
    f"{c} AS new_value FROM paired WHERE pos > 1 AND old_{c} IS DISTINCT FROM {c}"
    for c in _TRACKED)}
"""

# Columns of the three raw record tables; the second list names the text ones.
_RAW_COLUMNS = {
    "student_records": (
        ("id_discente", "nivel_ensino", "status", "sexo", "raca", "ano_nascimento",
         "ano_ingresso", "periodo_ingresso", "cotista", "estado_origem", "cidade_origem",
         "estado", "municipio", "bairro", "id_curso", "curso", "forma_ingresso", "tipo_cota",
         "descricao_tipo_cota", "extracted_at", "src_file", "src_line"),
        ("id_curso", "extracted_at", "src_line")),
    "enrolment_rows": (
        ("discente", "id_turma", "descricao", "media_final", "numero_total_faltas",
         "reposicao", "ano", "periodo", "src_file", "src_line"),
        ("id_turma", "src_line")),
    "status_changes": (
        ("id_discente", "situacao", "ano_alteracao_situacao", "periodo_alteracao_situacao",
         "data_alteracao_situacao", "recorded_at", "src_file", "src_line"),
        ("recorded_at", "src_line")),
}


def _profile(table: str, column: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE trim({column}) = '')" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {column}) AS distinct_values FROM {table}")


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(table, column, column not in non_text)
    for table, (columns, non_text) in _RAW_COLUMNS.items() for column in columns)

TRAIN_SIDE = "(('0x' || substr(md5('42:' || id_discente), 1, 8))::BIGINT >= 858993459)"

TRAIN_TEST_SPLIT_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL})
SELECT id_discente, aluno_evadio,
       CASE WHEN {TRAIN_SIDE} THEN 'train' ELSE 'test' END AS split
FROM training
"""

LABEL_ENCODE_CATEGORIES_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
vals AS (
  SELECT DISTINCT 'sexo' AS feature, sexo AS value FROM training
  UNION ALL SELECT DISTINCT 'raca', raca FROM training
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "binary") - 1
            AS INTEGER) AS code
FROM vals
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
train AS (SELECT aluno_evadio FROM training WHERE {TRAIN_SIDE}),
counts AS (SELECT aluno_evadio, count(*) AS n FROM train GROUP BY aluno_evadio)
SELECT aluno_evadio, n,
       CAST((SELECT count(*) FROM train) AS DOUBLE)
         / ((SELECT count(*) FROM counts) * n) AS weight
FROM counts
"""

_SCALED = ("sexo", "raca", "ano_ingresso", "periodo_ingresso", "cotista", "idade",
           "disciplinas_cursadas", "disciplina_aprovada", "disciplina_indeferido",
           "disciplina_outros", "disciplina_reprovada", "disciplina_trancada",
           "media_final_geral", "total_faltas", "total_reposicoes", "semestres_cursados")

STANDARD_SCALE_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
codes AS ({LABEL_ENCODE_CATEGORIES_SQL}),
encoded AS (
  SELECT {", ".join(
      f"CAST(cs.code AS DOUBLE) AS sexo" if c == "sexo" else
      f"CAST(cr.code AS DOUBLE) AS raca" if c == "raca" else
      f"CAST(t.{c} AS DOUBLE) AS {c}" for c in _SCALED)}
  FROM training t
  JOIN codes cs ON cs.feature = 'sexo' AND cs.value = t.sexo
  JOIN codes cr ON cr.feature = 'raca' AND cr.value = t.raca
  WHERE {TRAIN_SIDE.replace("id_discente", "t.id_discente")}
),
long AS (UNPIVOT encoded ON {", ".join(_SCALED)} INTO NAME feature VALUE x)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS std_pop,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY feature
"""

# The feature CTEs of the training table, without its final selection.
FEATURES_WITH = TRAINING_TABLE_SQL.split("SELECT * FROM features")[0]

_FEATURE_COLUMNS = ("id_discente", "sexo", "raca", "ano_nascimento", "ano_ingresso",
                    "periodo_ingresso", "cotista", "idade", "disciplinas_cursadas",
                    "disciplina_aprovada", "disciplina_indeferido", "disciplina_outros",
                    "disciplina_reprovada", "disciplina_trancada", "media_final_geral",
                    "total_faltas", "total_reposicoes", "semestres_cursados")

STUDENT_FEATURES_SQL = FEATURES_WITH + "SELECT * EXCLUDE (aluno_evadio) FROM features\n"

CLEAN_FEATURES_SQL = FEATURES_WITH + f"""
SELECT * EXCLUDE (aluno_evadio) FROM features
WHERE ano_ingresso >= 2010 AND sexo IN ('M', 'F')
  AND {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURE_COLUMNS)}
"""

_SUMMARISED = ("ano_nascimento", "periodo_ingresso", "cotista", "idade",
               "disciplinas_cursadas", "disciplina_aprovada", "disciplina_indeferido",
               "disciplina_outros", "disciplina_reprovada", "disciplina_trancada",
               "media_final_geral", "total_faltas", "total_reposicoes", "semestres_cursados",
               "aluno_evadio")

FEATURE_SUMMARY_BY_YEAR_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
wide AS (
  SELECT ano_ingresso, CAST(aluno_evadio AS DOUBLE) AS label,
         {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _SUMMARISED)}
  FROM training
),
long AS (UNPIVOT wide ON {", ".join(_SUMMARISED)} INTO NAME feature VALUE x),
stats AS (
  SELECT ano_ingresso, feature, count(*) AS rows, avg(x) AS mean, stddev_pop(x) AS stddev,
         min(x) AS min, max(x) AS max, sum(CAST(x AS DECIMAL(38, 6))) AS exact_sum
  FROM long GROUP BY ALL
)
SELECT s.ano_ingresso, s.feature, s.rows, s.mean, s.stddev, s.min, s.max,
       avg(l.label) FILTER (WHERE CAST(l.x AS DECIMAL(38, 6)) * s.rows > s.exact_sum)
         AS dropout_mean
FROM stats s JOIN long l USING (ano_ingresso, feature)
GROUP BY ALL
"""

RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH training AS ({TRAINING_TABLE_SQL}),
scored AS (
  SELECT aluno_evadio AS y,
         CASE WHEN disciplina_reprovada > disciplina_aprovada THEN 1 ELSE 0 END AS p
  FROM training
),
per_class AS (
  SELECT c, tp, fp, fn, tp + fn AS support,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM (
    SELECT cls.c,
      CAST(count(*) FILTER (WHERE s.y = cls.c AND s.p = cls.c) AS DOUBLE) AS tp,
      CAST(count(*) FILTER (WHERE s.y <> cls.c AND s.p = cls.c) AS DOUBLE) AS fp,
      CAST(count(*) FILTER (WHERE s.y = cls.c AND s.p <> cls.c) AS DOUBLE) AS fn
    FROM (VALUES (0), (1)) cls(c) LEFT JOIN scored s ON true GROUP BY cls.c)
),
metrics AS (
  SELECT c, support, precision, recall,
         CASE WHEN precision + recall > 0
              THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM per_class
),
long AS (UNPIVOT metrics ON precision, recall, f1, support INTO NAME metric VALUE value),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(CAST(y = p AS DOUBLE)) AS acc FROM scored)
SELECT metric, CAST(c AS VARCHAR) AS class, value FROM long
UNION ALL
SELECT l.metric, 'macro avg', CASE WHEN l.metric = 'support' THEN total.n ELSE avg(l.value) END
FROM long l, total GROUP BY l.metric, total.n
UNION ALL
SELECT l.metric, 'weighted avg',
       CASE WHEN l.metric = 'support' THEN total.n
            WHEN total.n > 0 THEN sum(l.value * m.support) / total.n ELSE 0 END
FROM long l JOIN metrics m USING (c), total GROUP BY l.metric, total.n
UNION ALL
SELECT 'accuracy', NULL, coalesce(acc, 0) FROM total
"""


def _as_of_term(year: int, term: int) -> str:
    """The training table SQL restricted to records known by the end of a term."""
    cutoff = year * 10 + term
    next_term = f"{year}-08-01" if term == 1 else f"{year + 1}-02-01"
    steps = (
        ("FROM keyed WHERE k IS NOT NULL",
         "FROM keyed WHERE k IS NOT NULL"
         f" AND extracted_at < TIMESTAMPTZ '{next_term} 00:00:00+00'"),
        ("  FROM enrolment_rows\n",
         f"  FROM enrolment_rows WHERE {_int('ano')} * 10 + {_int('periodo')} <= {cutoff}\n"),
        ("  FROM status_changes\n",
         f"  FROM status_changes WHERE {_int('ano_alteracao_situacao')} * 10"
         f" + {_int('periodo_alteracao_situacao')} <= {cutoff}\n"),
        ("WHERE ano_ingresso >= 2010",
         f"WHERE ano_ingresso * 10 + periodo_ingresso <= {cutoff} AND ano_ingresso >= 2010"),
    )
    sql = TRAINING_TABLE_SQL
    for old, new in steps:
        assert sql.count(old) == 1, old
        sql = sql.replace(old, new)
    return sql


FEATURES_AS_OF_TERM_SQL = _as_of_term(2019, 1)
