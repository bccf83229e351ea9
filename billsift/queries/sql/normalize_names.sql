SELECT party_id, party_name, party_name_norm FROM {{worded_parties}}
