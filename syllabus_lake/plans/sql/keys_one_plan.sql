-- uses: _plan_links
SELECT ap_isu_id FROM _plan_links WHERE ap_isu_id = 18339
