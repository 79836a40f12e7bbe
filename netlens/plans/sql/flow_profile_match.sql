-- uses: profiled_flows
SELECT flow_id, profile_names, strict_names FROM profiled_flows
