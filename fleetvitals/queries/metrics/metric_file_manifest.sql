SELECT instance, week, source_file, metric_id, metric, included,
       if(included, count(line_no), NULL) AS datapoints, if(included, count(value), NULL) AS valued
FROM named_exports LEFT JOIN metric_ingest USING (instance, week, source_file, metric)
GROUP BY instance, week, source_file, metric_id, metric, included
