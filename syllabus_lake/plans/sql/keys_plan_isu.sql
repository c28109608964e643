-- uses: _plan_links
SELECT ap_isu_id FROM _plan_links ORDER BY ap_isu_id NULLS LAST
