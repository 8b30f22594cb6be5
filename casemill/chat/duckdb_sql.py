"""DuckDB reference SQL for the chat queries."""

from casemill.sources.duckdb_sql import json_integer

COMPLETIONS = f"""
WITH calls AS (SELECT DISTINCT call_id, CASE WHEN json_valid(response) THEN response END AS answer FROM chat_calls)
SELECT call_id, coalesce(json_type(answer) = 'OBJECT', false) AS valid,
       json_extract_string(answer, '$.model') AS model,
       json_extract_string(answer, '$.choices[0].message.content') AS content,
       json_extract_string(answer, '$.choices[0].finish_reason') AS finish_reason,
       {json_integer("answer", "$.usage.prompt_tokens")} AS prompt_tokens,
       {json_integer("answer", "$.usage.completion_tokens")} AS completion_tokens,
       {json_integer("answer", "$.usage.total_tokens")} AS total_tokens
FROM calls
"""

USAGE_BY_MODEL = f"""
SELECT call_day, model, count(*) AS calls, count(content) AS answered,
       count(*) FILTER (finish_reason = 'length') AS cut_short,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
FROM ({COMPLETIONS}) JOIN (SELECT DISTINCT call_id, called_at::DATE AS call_day FROM chat_calls) USING (call_id)
GROUP BY call_day, model
"""
