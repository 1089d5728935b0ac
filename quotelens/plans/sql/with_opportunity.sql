SELECT q.unit, q.quote_id, o.opportunity_no AS crm_no, o.lost_reason, o.lost_comments, o.lost_stage
FROM quotes q LEFT JOIN opportunities o ON lower(rtrim(o.opportunity_no)) = lower(rtrim(q.opportunity_no))
