-- Each IPv4 address seen in traffic beside every lookup entry that contains it.
-- uses: flow_addresses, lookup_networks
SELECT ip, lookup_networks.* FROM flow_addresses JOIN lookup_networks ON number BETWEEN low AND high
