-- Class and forest parameters of each registered model, from its metadata text;
-- a parameter comes from paramMap, else defaultParamMap.
WITH j AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS doc FROM model_registry
),
r AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS valid FROM j
)
SELECT model_id, model_path, valid,
       CASE WHEN valid AND json_extract_string(doc, '$.class') LIKE '%RandomForestRegressionModel' THEN 'forest'
            WHEN valid AND json_extract_string(doc, '$.class') LIKE '%PipelineModel' THEN 'pipeline' END AS kind,
       CASE WHEN valid THEN TRY_CAST(coalesce(json_extract_string(doc, '$.paramMap.seed'),
                                              json_extract_string(doc, '$.defaultParamMap.seed')) AS BIGINT) END AS seed,
       CASE WHEN valid THEN TRY_CAST(coalesce(json_extract_string(doc, '$.paramMap.numTrees'),
                                              json_extract_string(doc, '$.defaultParamMap.numTrees')) AS INTEGER) END AS num_trees,
       CASE WHEN valid THEN TRY_CAST(coalesce(json_extract_string(doc, '$.paramMap.maxDepth'),
                                              json_extract_string(doc, '$.defaultParamMap.maxDepth')) AS INTEGER) END AS max_depth,
       CASE WHEN valid THEN TRY_CAST(coalesce(json_extract_string(doc, '$.paramMap.maxBins'),
                                              json_extract_string(doc, '$.defaultParamMap.maxBins')) AS INTEGER) END AS max_bins
FROM r
