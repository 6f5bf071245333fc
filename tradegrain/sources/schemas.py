"""Declared schemas of the input tables. Codes and years are strings to preserve leading zeros."""

_CODE_LIST = """
    country string, due_diligence_policy string, year_signature string, year_implementation string,
    classification string, code string, parent_code string, level string
"""

SCHEMAS = {
    "trade_reports": """
        batch_id bigint, period string, reporter_iso string, reporter_desc string, flow_code string,
        partner_iso string, partner_desc string, cmd_code string, cmd_desc string, classification_code string,
        net_wgt double, primary_value double, released_at timestamp_ltz, landed_at timestamp_ltz
    """,
    "trade_revisions": """
        revision_id bigint, period string, reporter_iso string, reporter_desc string, flow_code string,
        partner_iso string, partner_desc string, cmd_code string, net_wgt double, primary_value double,
        withdrawn boolean, released_at timestamp_ltz, landed_at timestamp_ltz
    """,
    "trade_responses": """
        response_id bigint, request_id bigint,
        asked struct<reporter_iso: string, periods: array<string>, cmd_codes: array<string>,
                     flow_codes: array<string>>,
        http_status int, landed_at timestamp_ltz, body string
    """,
    "forestry_stats": """
        domain_code string, area_code_iso3 string, area string, element_code string, element string,
        item_code string, item string, year string, unit string, value double, flag string, note string
    """,
    "forestry_codes": "domain_code string, dimension string, code string, label string",
    "hs_classification": "classification string, code string, description string, parent_code string, level string",
    "hs_successions": "from_classification string, from_code string, to_classification string, to_code string",
    "policy_codes": _CODE_LIST,
    "placebo_codes": _CODE_LIST,
    "countries": "reporter_desc string, reporter_iso string",
    "country_groups": "group_name string, policy_year int, country_names array<string>, iso_codes array<string>",
    "item_bridge": "hs_prefix string, item_code string, kg_per_unit double",
}

# Natural key of a record in trade_reports and trade_revisions. Uniqueness is not enforced.
RECORD_KEY = ("period", "reporter_iso", "flow_code", "partner_iso", "cmd_code")
